"""Document fingerprints using one-permutation MinHash, implemented as native Spark expressions with no shuffle.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash. An empty bin
is filled from the first non-empty bin in its own probe sequence (optimal densification; Shrivastava, 2017). Only the
low bits of each bin are stored (b-bit MinHash; Li and König, 2010), and the estimate corrects for random collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pileon.errors import SettingsError
from pileon.llm.frames import let, or_empty

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` * `bits` bits.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words produces a single
    shingle, so null, empty and blank texts share a fingerprint. Texts are never truncated.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise SettingsError(
                "bits must be 1, 2, 4 or 8, and bins a power of two that fills 64 bits or more"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of `text` as an array of 64-bit words."""
        return let(
            let(self._bin_minima(self._shingle_hashes(text)), self._densified),
            self._packed,
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(lowest_bits if self.bits > 1 else -1).cast("long")

        def count_mismatched_bins(diff: Column) -> Column:
            shifted = [shiftrightunsigned(diff, shift) for shift in range(self.bits)]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        diffs = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        mismatches = aggregate(
            diffs, lit(0), lambda acc, diff: acc + count_mismatched_bins(diff)
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    @property
    def _value_bits(self) -> int:
        return 65 - self.bins.bit_length()

    def _bin(self, value: Column) -> Column:
        return shiftright(value, self._value_bits)

    def _shingle_hashes(self, text: Column | str) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(0), greatest(size(words) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts,
                lambda start: xxhash64(
                    *(get(words, start + offset) for offset in offsets)
                ),
            )

        words = regexp_extract_all(lower(or_empty(text)), lit(r"\S+"), 0)
        return let(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. A max-value sentinel per bin ensures none is skipped."""
        max_value = 2**self._value_bits - 1
        bin_ids = sequence(
            lit(-self.bins // 2).cast("long"), lit(self.bins // 2 - 1).cast("long")
        )
        sentinels = transform(
            bin_ids, lambda bin_id: shiftleft(bin_id, self._value_bits) + max_value
        )

        def get_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda value, i: ~self._bin(value).eqNullSafe(
                    self._bin(get(ordered, i - 1))
                ),
            )

        minima = let(sort_array(concat(hashes, sentinels)), get_first_per_bin)
        return transform(
            minima, lambda value: when(value.bitwiseAND(max_value) != max_value, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin by probing a few hashed bins, then all bins in hash order to guarantee termination.

        A copied value is rehashed with its destination bin. Otherwise random collisions would affect all its copies at
        once.
        """

        def fill_bin(empty_bin: Column, filled: Column) -> Column:
            probes = [
                xxhash64(empty_bin, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_DIRECT_PROBES)
            ]
            ranked = transform(
                filled,
                lambda value: struct(
                    xxhash64(self._bin(value), empty_bin), value.alias("value")
                ),
            )
            source_hash = coalesce(
                *(minima[probe.cast("int")] for probe in probes),
                array_min(ranked)["value"],
            )
            return xxhash64(empty_bin, source_hash)

        return let(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda filled: transform(
                minima, lambda value, i: coalesce(value, fill_bin(i, filled))
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_word(first_bin: Column) -> Column:
            return aggregate(
                sequence(first_bin, first_bin + (bins_per_word - 1)),
                lit(0).cast("long"),
                lambda acc, i: shiftleft(acc, self.bits).bitwiseOR(
                    values[i].bitwiseAND(2**self.bits - 1)
                ),
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)), pack_word
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
