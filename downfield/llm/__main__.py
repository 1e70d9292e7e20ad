"""Command-line entry point for reports: `python -m downfield.llm REPORT DATA_DIR [options]`."""

from downfield.catalog import discover_jobs
from downfield.cli import main
from downfield.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
