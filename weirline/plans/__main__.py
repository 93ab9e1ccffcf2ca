"""``python -m weirline.plans`` lists the built-in jobs, or runs one on a data directory."""

from __future__ import annotations

import pkgutil
from collections.abc import Sequence

from weirline import plans
from weirline.job_command import Job, discover_jobs, run_named_job


def load_builtin_jobs() -> dict[str, Job]:
    modules = (
        pkgutil.resolve_name(f"{plans.__name__}.{name}") for name in plans.JOB_MODULES
    )
    return discover_jobs(*modules)


def main(argv: Sequence[str] | None = None) -> None:
    run_named_job(plans.__name__, load_builtin_jobs(), argv)


if __name__ == "__main__":
    main()
