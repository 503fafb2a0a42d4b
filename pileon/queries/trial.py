"""Default settings and scratch store setup shared by the queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from pileon.config import Settings
from pileon.plans.stored_log import init_from_landed_table
from pileon.session import create_scratch_folder
from pileon.sources.store import Store
from pileon.sources.tables import Tables

DEFAULT_SETTINGS = Settings(run_time=datetime(2024, 3, 1, 5, 1, tzinfo=UTC))
"""The run time is fixed so that query results are reproducible. Pass custom settings to override it."""


def create_scratch_store(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> tuple[Tables, Store]:
    """Return the landing tables and a new scratch store initialized with those named in `seed_tables`."""
    tables = Tables(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark))
    for name in seed_tables:
        init_from_landed_table(store, tables, name)
    return tables, store
