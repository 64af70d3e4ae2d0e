"""CLI entry point for the corpus jobs: ``python -m martwright.llm <job> <data folder> [options]``."""

from martwright.cli import get_module_jobs, main
from martwright.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
