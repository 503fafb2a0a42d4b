"""Account selection, for running a job on specific accounts instead of the full account list."""

from __future__ import annotations

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame

from pileon.errors import SettingsError
from pileon.functions.sql import literal
from pileon.plans.lookups import read_lookup
from pileon.sources.store import Store
from pileon.sources.tables import Tables


def select_accounts(
    tables: Tables, store: Store, job: str, names: Collection[str] | None
) -> tuple[DataFrame, str]:
    """Return the accounts to process and the job name used to track progress.

    Explicit `names` are enabled regardless of the account list. Progress is tracked separately for each selection, so
    a run for a few accounts does not count as the full daily run.
    """
    if names is None:
        return read_lookup(tables, store, "accounts"), job
    if (
        isinstance(names, str)
        or not names
        or not all(isinstance(name, str) for name in names)
    ):
        raise SettingsError(
            f"names must be a non-empty list of screen names, not {names!r}"
        )
    names_sql = ", ".join(map(literal, sorted(set(names))))
    accounts = tables.spark.range(1).selectExpr(
        f"posexplode(array({names_sql})) AS (line_no, screen_name)",
        "1 AS toscrape",
        "1 AS topost",
    )
    return accounts, f"{job}-{hashlib.sha256(names_sql.encode()).hexdigest()[:8]}"
