"""CLI entry points for schedulers. Each takes one settings file and returns an exit code."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from weirline.session import command_session
from weirline.settings import InvalidSettings, JobSettings, read_settings
from weirline.streaming.load import TopicLoad, run_sequentially


def load_command(arguments: Sequence[str] | None = None) -> int:
    """Drain the topic of each job in a settings file into its table, then exit."""
    return _run_jobs(
        load_command, arguments, lambda spark, job: TopicLoad(spark, job).run()
    )


def maintain_command(arguments: Sequence[str] | None = None) -> int:
    """Run table maintenance for each job in a settings file, without loading data."""
    return _run_jobs(
        maintain_command, arguments, lambda spark, job: TopicLoad(spark, job).maintain()
    )


def replay_command(arguments: Sequence[str] | None = None) -> int:
    """Replay dead-letter messages that can now be decoded, for each job in a settings file."""
    return _run_jobs(
        replay_command,
        arguments,
        lambda spark, job: TopicLoad(spark, job).replay_dead_letters(),
    )


def _run_jobs(
    command: Callable,
    arguments: Sequence[str] | None,
    run_job: Callable[[SparkSession, JobSettings], object],
) -> int:
    parser = argparse.ArgumentParser(description=command.__doc__)
    parser.add_argument(
        "settings_file", help="a JSON or TOML file with one job or a group"
    )
    try:
        jobs = read_settings(parser.parse_args(arguments).settings_file)
    except InvalidSettings as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirline").setLevel(logging.INFO)
    with command_session(jobs[0].job_group or jobs[0].job_name) as spark:
        results = [
            result
            for _, result in run_sequentially(jobs, lambda job: run_job(spark, job))
        ]
    return int(any(isinstance(result, Exception) for result in results))
