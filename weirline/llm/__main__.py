"""``python -m weirline.llm`` lists the corpus jobs, or runs one on a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from weirline.job_command import discover_jobs, run_named_job
from weirline.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    run_named_job("weirline.llm", discover_jobs(queries), argv)


if __name__ == "__main__":
    main()
