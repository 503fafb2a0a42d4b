"""Select the top row or top N rows per group, discarding lower-ranked rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from pileon.functions.sql import exprs
from pileon.operators.joins import bloom_filter_rows
from pileon.operators.ordering import Order, rank_in_groups

# Log row ranking expressions for `get_top_row_per_group` and `max_by`. The maximum value is selected and nulls rank
# lowest. Bitwise NOT (`~`) reverses integer ordering, so ties are broken by the lowest `log_seq`.
NEWEST = "struct(created_at, ~log_seq)"
OLDEST = "struct(~unix_micros(created_at), ~log_seq)"
HIGHEST_RATIO = "struct(ratio, ~log_seq)"
LOWEST_RATIO = "struct(-ratio, ~log_seq)"


def get_top_row_per_group(
    df: DataFrame, group_cols: Sequence[str], ranking: str
) -> DataFrame:
    """Return the full row with the maximum `ranking` in each group."""
    columns = df.columns
    value_cols = ", ".join(name for name in columns if name not in group_cols)
    top_rows = df.groupBy(*group_cols).agg(
        expr(f"max_by(struct({value_cols}), {ranking}) AS _best")
    )
    return top_rows.selectExpr(
        *(name if name in group_cols else f"_best.{name}" for name in columns)
    )


def prefilter_top_candidates(
    df: DataFrame, group_cols: Sequence[str], ranking: str
) -> DataFrame:
    """Filter `df` to the rows that may have their group's maximum `ranking` struct. There are no false negatives.

    Spark sorts all rows to aggregate a struct. Aggregating only its first field needs no sort and rules out most rows.
    """
    first_field = df.selectExpr(ranking).schema[0].dataType.names[0]
    keyed = df.selectExpr("*", f"{ranking}.{first_field} AS _lead")
    return bloom_filter_rows(
        keyed,
        keyed.groupBy(*group_cols).agg(F.max("_lead").alias("_lead")),
        [*group_cols, "_lead"],
    ).drop("_lead")


def get_latest_version(
    df: DataFrame, key_col: str = "status_id", version_col: str = "fetched_at"
) -> DataFrame:
    """Return the row with the highest version for each key. Rows with the same key and version must be duplicates.

    Each column is aggregated separately so that Spark can prune unused columns from the scan.
    """
    return df.groupBy(key_col).agg(
        *exprs(
            *(
                f"max_by({name}, {version_col}) AS {name}"
                for name in df.columns
                if name != key_col
            )
        )
    )


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `rank_col`. `order_by` must have no ties.

    Spark's window group limit optimization trims each group to `n` rows per task before the shuffle, but only for a
    small `n`. Larger values fall back to range-partitioned ranking with `rank_in_groups`.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked.where(f"{rank_col} <= {n}")
    ranked = rank_in_groups(df, group_cols, order_by, rank=rank_col, size="_size")
    return ranked.where(f"{rank_col} <= {n}").selectExpr(
        *df.columns, f"int({rank_col}) AS {rank_col}"
    )
