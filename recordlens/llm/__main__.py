"""Command-line interface: ``python -m recordlens.llm JOB INPUT_DIR OUTPUT_DIR``."""

from collections.abc import Sequence

from recordlens import llm
from recordlens.cli import collect_jobs, run_command
from recordlens.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    run_command(llm, collect_jobs(jobs), argv)


if __name__ == "__main__":
    main()
