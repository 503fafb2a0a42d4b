"""Histograms, quantiles and densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.functions.numbers import is_finite
from pileon.functions.sql import exprs, literal
from pileon.functions.times import MICROS_PER_HOUR
from pileon.operators.ordering import find_values_at_ranks
from pileon.session import materialize

_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 9


def compute_log_histograms(metrics: DataFrame, bins: int = 10) -> DataFrame:
    """Count accounts per metric and bin, using shared log-scale bins over the positive values from `unpivot_metrics`."""
    log_values = metrics.where("metric_value > 0").selectExpr(
        "metric", "log10(metric_value) AS height"
    )
    axis = log_values.selectExpr(
        f"struct(min(height) AS low, (max(height) - min(height)) / {bins} AS width)"
    ).scalar()
    # The epsilon prevents floating-point error from moving a value on a bin edge into the lower bin.
    bin_no = f"if(axis.width = 0, 1, least(int((height - axis.low) / axis.width + 1E-11) + 1, {bins}))"
    return (
        log_values.withColumn("axis", axis)
        .selectExpr("metric", f"{bin_no} AS bin_no", "axis.low", "axis.width")
        .groupBy("metric", "bin_no", "low", "width")
        .agg(expr("count(*) AS n_accounts"))
        .selectExpr(
            "metric",
            "bin_no",
            "pow(10, low + (bin_no - 1) * width) AS bin_low",
            "pow(10, low + bin_no * width) AS bin_high",
            "n_accounts",
        )
    )


def estimate_ratio_quantiles(
    log: DataFrame, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of each account's finite ratios, using mergeable sketches to avoid a sort."""
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles = f"approx_percentile(ratio, array({probabilities}), {math.ceil(1 / rank_error)}) AS quantiles"
    stack_args = ", ".join(
        f"{percentile}, n_rows, quantiles[{index}]"
        for index, percentile in enumerate(percentiles)
    )
    return (
        log.where(is_finite("ratio"))
        .groupBy("screen_name")
        .agg(*exprs("count(*) AS n_rows", quantiles))
        .selectExpr(
            "screen_name",
            f"stack({len(percentiles)}, {stack_args}) AS (pct, n_rows, ratio_at)",
        )
    )


def _interquartile_range(timestamps: DataFrame, n: int, start: int, end: int) -> float:
    """Compute the exact IQR by linear interpolation from the four values adjacent to the quartiles."""
    (q1_rank, q1_remainder), (q3_rank, q3_remainder) = (
        divmod(quartile * (n - 1) + 4, 4) for quartile in (1, 3)
    )
    values = find_values_at_ranks(
        timestamps, "micros", [q1_rank, q1_rank + 1, q3_rank, q3_rank + 1], start, end
    )
    correction = (values[q3_rank + 1] - values[q3_rank]) * q3_remainder - (
        values[q1_rank + 1] - values[q1_rank]
    ) * q1_remainder
    return values[q3_rank] - values[q1_rank] + correction / 4


def estimate_time_density(posts: DataFrame, num_points: int = 512) -> DataFrame:
    """Estimate the per-hour density of `created_at` using a Gaussian kernel and Silverman's bandwidth.

    The result is empty if there are fewer than two distinct timestamps. Posts are grouped into bins much narrower
    than the bandwidth, and each bin contributes only to grid points within the kernel cutoff. Smoothing cost is
    therefore independent of the number of posts, and the error stays well under 1% of the peak.
    """
    timestamps = materialize(posts.selectExpr("unix_micros(created_at) AS micros"))
    n, start, end, stddev = timestamps.selectExpr(
        "count(*)", "min(micros)", "max(micros)", "stddev(micros)"
    ).first()
    if start == end:
        return timestamps.limit(0).selectExpr(
            "0 AS point_no", "0D AS hours_from_start", "0D AS density"
        )
    spread = (
        min(stddev, _interquartile_range(timestamps, n, start, end) / 1.34) or stddev
    )
    bandwidth = 0.9 * spread * n**-0.2
    # Positions below are in units of bandwidth.
    step = literal((end - start) / (num_points - 1) / bandwidth)
    scale = literal(MICROS_PER_HOUR / (n * bandwidth * math.sqrt(2 * math.pi)))
    contributions = (
        timestamps.selectExpr(f"(micros - {start}L) / {literal(bandwidth)} AS position")
        .groupBy(expr(f"floor(position * {_CELLS_PER_BANDWIDTH})"))
        .agg(*exprs("count(*) AS n", "avg(position) AS centre"))
        .selectExpr(
            "n",
            "centre",
            f"greatest(ceil((centre - {_KERNEL_CUTOFF}) / {step}), 0) AS first_point",
            f"least(floor((centre + {_KERNEL_CUTOFF}) / {step}), {num_points - 1}) AS last_point",
        )
        .where("first_point <= last_point")
        .selectExpr(
            "n", "centre", "explode(sequence(first_point, last_point)) AS point"
        )
        .selectExpr("point", f"n * exp(-pow(point * {step} - centre, 2) / 2) AS mass")
    )
    grid_points = posts.sparkSession.range(num_points, numPartitions=1).selectExpr(
        "id AS point", "0D AS mass"
    )
    return (
        contributions.unionByName(grid_points)
        .groupBy("point")
        .agg(expr(f"sum(mass) * {scale} AS density"))
        .selectExpr(
            "int(point) + 1 AS point_no",
            f"point * {literal((end - start) / MICROS_PER_HOUR)} / {num_points - 1} AS hours_from_start",
            "density",
        )
    )
