"""The command line of the scheduled jobs, and what it shares with that of `pileon.admin`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pileon.config import Settings, load_settings
from pileon.errors import PileonError
from pileon.plans.daily import run_action
from pileon.session import build_session


def add_settings_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--config",
        default="pileon.toml",
        help="the settings file (default: %(default)s)",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="such as 2024-03-01T05:01Z; give the same one again to restart a run (default: now)",
    )


def start(options: argparse.Namespace) -> Settings:
    """Switch on the jobs' reports, and read and check the settings before any session is started."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pileon").setLevel(logging.INFO)
    return load_settings(
        options.config, **({"run_time": options.run_time} if options.run_time else {})
    )


@contextmanager
def plain_errors() -> Iterator[None]:
    """End with a one-line message and status 1 when a job refuses to go on. Only a bug deserves a traceback."""
    try:
        yield
    except PileonError as error:
        raise SystemExit(f"pileon: {error}") from error


@plain_errors()
def run_scheduled(arguments: Sequence[str] | None = None) -> None:
    """Run the action that `arguments` name, by default those of the process."""
    parser = argparse.ArgumentParser(
        prog="python -m pileon", description="Score new posts, or post about the worst."
    )
    parser.add_argument(
        "action",
        nargs="?",
        default="post",
        help="scrape or post (default: %(default)s)",
    )
    parser.add_argument(
        "--accounts",
        nargs="+",
        metavar="NAME",
        help="run for these instead of the account list",
    )
    add_settings_options(parser)
    options = parser.parse_args(arguments)
    settings = start(options)
    run_action(build_session(), settings, options.action, options.accounts)
