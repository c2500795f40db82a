"""Entry point for corpus queries: `python -m chartloom.llm QUERY FOLDER --save NEW_DIR`."""

from chartloom.cli import main
from chartloom.jobs import discover_jobs
from chartloom.llm import queries

raise SystemExit(main(jobs=discover_jobs(queries)))
