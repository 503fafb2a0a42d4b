"""Resolve log rows that were recorded under a user's former screen name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pileon.functions.sql import assign, exprs
from pileon.operators.joins import join_lookup
from pileon.session import materialize


def resolve_current_names(log: DataFrame) -> DataFrame:
    """Return only the rows logged under a former screen name, with that `logged_name` and an `outcome`.

    A user's current name is the one on their newest post. A row is `renamed` to it unless another user has the same
    current name. That is a `conflict`, and the row keeps its logged name so that two users' histories are never merged.
    """
    name_expr = "max_by(screen_name, struct(status_id, log_seq)) AS current_name"
    users = materialize(
        log.groupBy("user_id").agg(
            *exprs(name_expr, "min(screen_name) < max(screen_name) AS moved")
        )
    )
    users_per_name = users.groupBy("current_name").count()
    renamed_users = join_lookup(
        users.where("moved"), users_per_name, "current_name", spread_by="user_id"
    )
    stale_rows = join_lookup(
        log, renamed_users, "user_id", spread_by="log_seq", few_match=True
    ).where("screen_name <> current_name")
    return assign(
        stale_rows,
        logged_name="screen_name",
        screen_name="if(count > 1, screen_name, current_name)",
        outcome="if(count > 1, 'conflict', 'renamed')",
    ).select(*log.columns, "logged_name", "outcome")
