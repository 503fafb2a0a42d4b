"""The stored `accounts`, `tones` and `profiles` lookup tables, and the jobs that rebuild the last two."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.config import Settings
from pileon.functions.times import format_file_timestamp
from pileon.operators.accounts import get_current_profiles, get_distinct_tones
from pileon.operators.checks import RowCountCheck, check_row_counts
from pileon.plans.stored_log import init_from_landed_table
from pileon.sources.store import Store
from pileon.sources.tables import Tables


def read_lookup(tables: Tables, store: Store, table_name: str) -> DataFrame:
    """Read `accounts`, `tones` or `profiles` from the store, falling back to the landed table."""
    return store.read(table_name) if store.has(table_name) else tables[table_name]


def replace_lookup(
    tables: Tables, store: Store, settings: Settings, table_name: str, df: DataFrame
) -> DataFrame:
    """Overwrite a lookup table, backing up any previous version if enabled, and report a drop in row count."""
    if not store.has(table_name) and tables.get(table_name) is not None:
        init_from_landed_table(store, tables, table_name)
    with store.run():
        old_df = store.read(table_name) if store.has(table_name) else None
        if settings.backup:
            store.back_up(
                table_name,
                f"{store.last_run}-{format_file_timestamp(settings.run_time)}",
                settings.keep_repair_backups,
            )
        new_df = store.replace(table_name, df)
        if old_df is not None:
            check_row_counts(
                RowCountCheck(
                    f"{table_name} did not shrink", old_df, "<=", new_df, "message"
                )
            )
    return new_df


def rebuild_tone_table(tables: Tables, store: Store, settings: Settings) -> DataFrame:
    """Rebuild `tones` from the distinct tones in the account list, with their moods."""
    return replace_lookup(
        tables,
        store,
        settings,
        "tones",
        get_distinct_tones(read_lookup(tables, store, "accounts")),
    )


def rebuild_profile_table(
    tables: Tables, store: Store, settings: Settings
) -> DataFrame:
    """Rebuild `profiles` from the latest user lookups for the tracked accounts."""
    profiles = get_current_profiles(
        read_lookup(tables, store, "accounts"), tables["user_lookups"]
    )
    return replace_lookup(tables, store, settings, "profiles", profiles)
