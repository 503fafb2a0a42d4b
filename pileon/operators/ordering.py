"""Row numbering, ranking and as-of joins that scale to groups of any size.

A standard window sorts an entire group in one task. These operators range-partition the rows so that a large group
spans many tasks, then carry state across partitions using a summary with one row per partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from pileon.functions.sql import exprs
from pileon.operators.joins import join_lookup
from pileon.session import materialize

Order = Sequence[Column | str]

_HISTOGRAM_BINS = 2048


def _range_partition_with_ids(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition `df` and add the partition id (`_block`) and an `_id` that is consecutive within a partition.

    Spark derives range boundaries from a sample, so the result is materialized to keep the ids stable.
    """
    id_exprs = [
        "spark_partition_id() AS _block",
        "monotonically_increasing_id() AS _id",
    ]
    return materialize(df.orderBy(*order_by).selectExpr("*", *id_exprs))


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global, consecutive, 1-based row number. `order_by` must have no ties."""
    partitioned = _range_partition_with_ids(df, order_by)
    offsets, rows_before = {}, 0
    for partition, first_id, size in sorted(
        partitioned.groupBy("_block").agg(*exprs("min(_id)", "count(*)")).collect()
    ):
        offsets[partition] = rows_before + 1 - first_id
        rows_before += size
    offset_literals = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        *df.columns, f"_id + array({offset_literals})[_block] AS {output_col}"
    )


def find_values_at_ranks(
    df: DataFrame, column: str, ranks: Sequence[int], min_value: int, max_value: int
) -> dict[int, int]:
    """Return the values of an integer column at the given 1-based `ranks`, without sorting the column.

    Each pass builds an equal-width histogram and narrows the search to the bins that contain the requested ranks.
    """
    # For each rank: the bounds of the range that contains it, and the number of values below that range.
    ranges = dict.fromkeys(ranks, (min_value, max_value, 0))
    while unresolved := {
        (low, high, num_below) for low, high, num_below in ranges.values() if low < high
    }:
        bin_clauses = [
            f"WHEN {column} BETWEEN {low}L AND {high}L "
            f"THEN {column} - ({column} - {low}L) % {(high - low) // _HISTOGRAM_BINS + 1}"
            for low, high, _ in unresolved
        ]
        binned = df.selectExpr(
            column, f"CASE {' '.join(bin_clauses)} END AS cell"
        ).where("cell IS NOT NULL")
        histogram = sorted(
            binned.groupBy("cell")
            .agg(*exprs(f"min({column})", f"max({column})", "count(*)"))
            .collect()
        )
        for low, high, num_below in unresolved:
            for _, bin_min, bin_max, n in (
                row for row in histogram if low <= row.cell <= high
            ):
                ranges |= {
                    rank: (bin_min, bin_max, num_below)
                    for rank in ranges
                    if num_below < rank <= num_below + n
                }
                num_below += n
    return {rank: value for rank, (value, _, _) in ranges.items()}


def rank_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, *, rank: str, size: str
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, and the group's `size`. `order_by` must have no ties."""
    partitioned = _range_partition_with_ids(df, [*group_cols, *order_by])
    join_keys = [*group_cols, "_block"]
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    offsets = (
        partitioned.groupBy(*join_keys)
        .agg(*exprs("min(_id) AS first_id", "count(*) AS n"))
        .selectExpr(
            *join_keys,
            f"sum(n) OVER ({group_window} ORDER BY _block) - n + 1 - first_id AS _shift",
            f"sum(n) OVER ({group_window}) AS {size}",
        )
    )
    with_offsets = join_lookup(
        partitioned, offsets, join_keys, spread_by="_id", nulls_match=True
    )
    return with_offsets.selectExpr(*df.columns, f"_id + _shift AS {rank}", size)


def with_nearest_positions(
    df: DataFrame, reference_df: DataFrame, group_col: str, position_col: str
) -> DataFrame:
    """Add `below` and `above`: the nearest lower and higher positions in `reference_df` for the row's group.

    This is an as-of join in both directions. Group keys must be non-null, and no row may have the same position as a
    reference row.
    """
    markers = reference_df.selectExpr(
        group_col, position_col, f"{position_col} AS _mark"
    )
    partitioned = _range_partition_with_ids(
        df.unionByName(markers, allowMissingColumns=True), [group_col, position_col]
    )
    within_partition = (
        f"IGNORE NULLS OVER (PARTITION BY {group_col}, _block ORDER BY {position_col})"
    )
    across_partitions = f"IGNORE NULLS OVER (PARTITION BY {group_col} ORDER BY _block)"
    # Only groups that span a partition boundary carry values over, so this table has at most two rows per partition.
    boundary_values = (
        partitioned.groupBy(group_col, "_block")
        .agg(*exprs("min(_mark) AS lowest", "max(_mark) AS highest"))
        .selectExpr(
            group_col,
            "_block",
            f"lag(highest) {across_partitions} AS _earlier",
            f"lead(lowest) {across_partitions} AS _later",
        )
        .where("coalesce(_earlier, _later) IS NOT NULL")
    )
    return (
        partitioned.selectExpr(
            "*",
            f"lag(_mark) {within_partition} AS _below",
            f"lead(_mark) {within_partition} AS _above",
        )
        .where("_mark IS NULL")
        .join(broadcast(boundary_values), [group_col, "_block"], "left")
        .selectExpr(
            *df.columns,
            "coalesce(_below, _earlier) AS below",
            "coalesce(_above, _later) AS above",
        )
    )
