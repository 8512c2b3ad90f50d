"""Command-line entry point for corpus jobs: ``python -m tillcast.llm JOB --data DIR [--output DIR]``."""

from tillcast.cli import main
from tillcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
