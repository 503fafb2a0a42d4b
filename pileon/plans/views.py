"""Materialized views with one row per account, updated incrementally without rescanning the base table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pileon.errors import DataCheckError
from pileon.functions.sql import exprs, observe_metrics
from pileon.operators.joins import can_broadcast, bloom_filter_rows
from pileon.operators.picking import get_top_row_per_group, prefilter_top_candidates
from pileon.sources.store import Store


@dataclass(frozen=True)
class MaterializedView:
    """A stored table `name` holding each account's top row by `ranking`, out of those matching the predicate `among`.

    `key` is the unique key column of the base table.
    """

    name: str
    key: str
    ranking: str
    among: str = "true"

    def of(self, df: DataFrame) -> DataFrame:
        return get_top_row_per_group(
            self._candidates(df), ["screen_name"], self.ranking
        )

    def _candidates(self, df: DataFrame) -> DataFrame:
        """Apply the view's predicate. If it has none, prefilter large inputs by ranking before full rows are sorted."""
        if self.among == "true" and not can_broadcast(df):
            return prefilter_top_candidates(df, ["screen_name"], self.ranking)
        return df.where(self.among)

    def add(self, store: Store, appended_rows: DataFrame) -> None:
        """Refresh the view after rows were appended to the base table."""
        self._rewrite(
            store,
            store.read(self.name).selectExpr("*", "false AS outdated"),
            appended_rows,
        )

    def change(
        self,
        store: Store,
        changed_rows: DataFrame,
        read_base_table: Callable[[], DataFrame],
    ) -> None:
        """Refresh the view after rows were inserted or updated in the base table.

        The table is read only for accounts whose row lost rank or eligibility, with no changed row ranking as high.
        """
        current_view = store.read(self.name)
        replacements = (
            changed_rows
            if can_broadcast(changed_rows)
            else bloom_filter_rows(changed_rows, current_view, [self.key])
        )
        flagged_view = current_view.join(
            replacements.selectExpr(self.key, "true AS outdated"), self.key, "left"
        )
        written_rows, n_unresolved = self._rewrite(
            store,
            flagged_view.selectExpr(*current_view.columns, "outdated"),
            changed_rows,
        )
        if n_unresolved:
            unresolved = written_rows.where("unsure").select("screen_name")
            recomputed = self.of(
                bloom_filter_rows(read_base_table(), unresolved, ["screen_name"])
            ).join(unresolved, "screen_name", "left_semi")
            store.replace(
                self.name,
                written_rows.where("NOT unsure")
                .select(current_view.columns)
                .union(recomputed.select(current_view.columns)),
            )

    def _rewrite(
        self, store: Store, current_view: DataFrame, changed_rows: DataFrame
    ) -> tuple[DataFrame, int]:
        """Rewrite the view using `current_view` in place of unchanged rows, validating it had one row per account."""
        columns = current_view.drop("outdated").columns
        candidates = self._candidates(changed_rows).selectExpr(
            *columns, "false AS outdated", "false AS in_view"
        )
        effective_ranking = f"if(outdated, NULL, {self.ranking})"
        top_rows = (
            current_view.selectExpr("*", "true AS in_view")
            .unionByName(candidates)
            .groupBy("screen_name")
            .agg(
                *exprs(
                    f"max_by(struct({', '.join(columns)}), {effective_ranking}) AS leader",
                    f"max({effective_ranking}) IS DISTINCT FROM max({self.ranking}) AS unsure",
                    "count_if(in_view) AS n_before",
                )
            )
        )
        top_rows, metrics = observe_metrics(
            top_rows,
            unsure="count(nullif(unsure, false))",
            most="coalesce(max(n_before), 0)",
        )
        updated_view = top_rows.selectExpr(
            *(name if name == "screen_name" else f"leader.{name}" for name in columns),
            "unsure",
        )
        written_rows = store.replace(self.name, updated_view, extra=["unsure"])
        if metrics.get["most"] > 1:
            raise DataCheckError(
                f"{self.name} should have at most one row per account, not {metrics.get['most']}"
            )
        return written_rows, metrics.get["unsure"]
