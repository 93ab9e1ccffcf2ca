"""Command-line interface for listing a package's built-in jobs or running one on a directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from weirline.session import command_session

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and _is_job(name, function)
    }


def run_named_job(
    package: str, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}",
        description="Run a ready-made job on a folder of Parquet tables.",
        epilog="\n".join(("jobs:", *summaries)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument(
        "--output", help="a new folder to write the result to, not show it"
    )
    args = parser.parse_args(argv)

    with command_session(args.job) as spark:
        result = jobs[args.job](spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _is_job(name: str, function: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(function):
        return False
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
