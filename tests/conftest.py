import uuid
from contextlib import contextmanager
from itertools import count

import pyarrow.parquet as pq
import pytest

from pileon.session import build_session
from pileon.sources.filesystem import FileSystem
from pileon.sources.store import Store
from pileon.streaming.runner import read_stream
from tests.awkward import generate_edge_case_tables
from tests.rows import make_arrow_table, write_landing_tables

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one that is far from UTC.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def session_options(spark, options: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    with session_options(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a table as a new Parquet file and returns the table's stream."""

    def append_and_read_stream(table: str, *rows: dict):
        (table_dir := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(table, list(rows)),
                table_dir / f"{uuid.uuid4()}.parquet",
            )
        return read_stream(spark, str(table_dir), table)

    return append_and_read_stream


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_publish(number: int = 1, *, published: bool = False):
    """Crash the enclosed job just before it publishes its `number`-th marker, or just after if `published` is set."""
    original_publish = FileSystem.publish_text
    call_counter = count(1)

    def publish_with_crash(self, path, text):
        should_crash = next(call_counter) == number
        if published or not should_crash:
            original_publish(self, path, text)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(FileSystem, "publish_text", publish_with_crash)
        yield
