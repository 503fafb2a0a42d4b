"""Replay an input table in micro-batches to backfill a streaming job's state."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from pileon.session import create_scratch_folder
from pileon.sources.tables import Tables
from pileon.streaming.runner import read_stream

DEFAULT_NUM_BATCHES = 3


def _count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def replay(
    tables: Tables,
    name: str,
    partition_key: str,
    n_batches: int = DEFAULT_NUM_BATCHES,
    without: Sequence[str] = (),
) -> DataFrame:
    """Stream the table in roughly `n_batches` micro-batches, in no particular order.

    A table with enough files and the declared schema is streamed in place. Otherwise it is first rewritten,
    hash-partitioned by `partition_key`, dropping the unneeded columns listed in `without`.
    """
    spark, df = tables.spark, tables[name]
    folder = tables.path(name)
    n_files = _count_input_files(df)
    if n_files < n_batches or not tables.is_as_declared(name):
        folder = f"{create_scratch_folder(spark)}/{name}"
        bucketed_df = df.drop(*without).selectExpr(
            "*", f"pmod(xxhash64({partition_key}), {n_batches}) AS hand"
        )
        bucketed_df.write.parquet(folder, partitionBy="hand")
        n_files = _count_input_files(
            spark.read.schema(bucketed_df.schema).parquet(folder)
        )
    return read_stream(spark, folder, name, max(math.ceil(n_files / n_batches), 1))


def replay_in_order(
    tables: Tables, name: str, time_column: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Write the table in up to `n_batches` ascending ranges of `time_column`, yielding its stream after each write.

    Run the job to completion after every yield so that it processes each range as one micro-batch.
    """
    spark, df = tables.spark, tables[name]
    folder = f"{create_scratch_folder(spark)}/{name}"
    time_expr = f"unix_micros({time_column})"
    quantiles = ", ".join(str(i / n_batches) for i in range(1, n_batches + 1))
    boundaries = sorted(
        set(
            df.selectExpr(
                f"approx_percentile({time_expr}, array({quantiles}), 100)"
            ).first()[0]
            or [0]
        )
    )[:-1]
    lower_bounds = ["true", *(f"{time_expr} > {boundary}L" for boundary in boundaries)]
    upper_bounds = [*(f"{time_expr} <= {boundary}L" for boundary in boundaries), "true"]
    for lower_bound, upper_bound in zip(lower_bounds, upper_bounds):
        df.where(f"{lower_bound} AND {upper_bound}").write.parquet(
            folder, mode="append"
        )
        yield read_stream(spark, folder, name, files_per_batch=2**31 - 1)
