"""Represent id sets as a few ranges that Spark can use to prune partitions, files and row groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from pileon.functions.sql import exprs

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_LEADING_BITS = 12


class IdRanges:
    """A set of ids, stored in `bounds` as sorted, inclusive (low, high) pairs.

    Overlapping and adjacent ranges are merged.
    """

    def __init__(self, ranges: Iterable[Sequence[int]] = ()) -> None:
        self.bounds: list[tuple[int, int]] = []
        for low, high in sorted(map(tuple, ranges)):
            if self.bounds and low <= self.bounds[-1][1] + 1:
                low = self.bounds[-1][0]
                high = max(self.bounds.pop()[1], high)
            self.bounds.append((low, high))

    def __bool__(self) -> bool:
        return bool(self.bounds)

    def __or__(self, other: IdRanges) -> IdRanges:
        return IdRanges(self.bounds + other.bounds)

    def __invert__(self) -> IdRanges:
        return IdRanges(
            IdRanges([(_LEAST - 1,) * 2, *self.bounds, (_GREATEST + 1,) * 2])._gaps()
        )

    def __sub__(self, other: IdRanges) -> IdRanges:
        return ~(~self | other)

    def _gaps(self) -> list[tuple[int, int]]:
        return [(left[1] + 1, right[0] - 1) for left, right in pairwise(self.bounds)]

    def widened(self, max_ranges: int) -> IdRanges:
        """Merge ranges across the narrowest gaps until at most `max_ranges` remain."""
        gaps_by_width = sorted(
            self._gaps(), key=lambda gap: gap[1] - gap[0], reverse=True
        )
        return IdRanges(self.bounds + gaps_by_width[max_ranges - 1 :])

    def and_above(self) -> IdRanges:
        """Return a copy with the last range extended to the maximum possible id."""
        return IdRanges(self.bounds + [(low, _GREATEST) for low, _ in self.bounds[-1:]])

    def highest(self) -> IdRanges:
        """Return a set containing only the highest id."""
        return IdRanges((high, high) for _, high in self.bounds[-1:])

    def buckets(self, bits: int) -> IdRanges:
        """Return the ranges of bucket numbers, computed as `id >> bits`."""
        return IdRanges((low >> bits, high >> bits) for low, high in self.bounds)

    def holds(self, column: str) -> str:
        """Return a SQL predicate, nested as a binary search, for whether `column` is in one of the ranges.

        A single IS NOT NULL check avoids a null check in every comparison. Without it, Spark's generated code for
        about fifty ranges is too large for the JVM to compile, and the whole scan is interpreted.
        """

        def build_predicates(
            bounds: list[tuple[int, int]], low_checks: list[str], high_checks: list[str]
        ) -> list[str]:
            if len(bounds) == 1:
                return low_checks + high_checks
            lower = bounds[: len(bounds) // 2]
            upper = bounds[len(bounds) // 2 :]
            in_lower = [
                f"{column} <= {lower[-1][1]}L",
                *build_predicates(lower, low_checks, []),
            ]
            in_upper = [
                f"{column} >= {upper[0][0]}L",
                *build_predicates(upper, [], high_checks),
            ]
            return [f"({' AND '.join(in_lower)} OR {' AND '.join(in_upper)})"]

        if not self.bounds:
            return "false"
        (min_id, _), (_, max_id) = self.bounds[0], self.bounds[-1]
        predicates = build_predicates(
            self.bounds, [f"{column} >= {min_id}L"], [f"{column} <= {max_id}L"]
        )
        return " AND ".join([*predicates, f"{column} IS NOT NULL"])


ALL_IDS = ~IdRanges()


def compute_id_ranges(df: DataFrame, column: str = "status_id") -> tuple[IdRanges, int]:
    """Return ranges covering all ids in `column`, and the number of rows with a non-null id.

    Ids are grouped by their leading bits, so at most 2**18 ranges are collected regardless of the number of ids.
    """
    shift_bits = (
        f"greatest(length(bin({column} ^ ({column} >> 63))) - {_LEADING_BITS}, 0)"
    )
    by_prefix = df.where(f"{column} IS NOT NULL").groupBy(
        *exprs(shift_bits, f"{column} >> {shift_bits}")
    )
    stats = by_prefix.agg(
        *exprs(f"min({column}) AS low", f"max({column}) AS high", "count(*) AS n")
    ).collect()
    return IdRanges((row.low, row.high) for row in stats), sum(row.n for row in stats)
