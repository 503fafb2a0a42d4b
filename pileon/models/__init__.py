"""Small, deterministic models that impute missing values. They are trained using aggregations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Predictions:
    """A model's predictions (`rows`), with the model and baseline scores on the `n_test` held-out rows."""

    rows: DataFrame
    n_test: int
    test_score: float | None
    baseline_score: float | None


def stable_sum(expr: str) -> str:
    """Return SQL that sums to six decimal places. Unlike a sum of doubles, it is independent of task order."""
    return f"double(sum(cast({expr} AS decimal(28, 6))))"
