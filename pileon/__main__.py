"""Entry point for the scheduled jobs: `python -m pileon [scrape|post] --config pileon.toml`."""

from pileon.cli import run_scheduled

run_scheduled()
