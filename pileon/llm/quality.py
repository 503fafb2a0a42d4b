"""Filter out texts that are too short or too repetitive, such as spam, menus and looping generated text.

Each text is evaluated independently within its input partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pileon.errors import SettingsError
from pileon.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    iter_chunk_slices,
    row_sums,
)
from pileon.llm.frames import struct_excluding, readable, limit_arrow_batch_size
from pileon.llm.splitting import Words, is_any_of, split_at
from pileon.llm.suffix_array import find_maximal_repeats, union

# Word delimiters, and the characters that are rare in prose but common in markup and spam.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHUNK_BYTES = 2**18
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
               repeat_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>"""


def _count_duplicate_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_offsets = np.append(np.flatnonzero(words.data == ord("\n")), len(words.data))
    line_codes = (
        to_binary_array(words.data, line_offsets).dictionary_encode().indices.to_numpy()
    )
    text_idx = np.searchsorted(words.offsets, line_offsets[:-1], "right") - 1
    nonblank_keys = np.sort(
        (text_idx * len(line_codes) + line_codes)[
            np.diff(np.searchsorted(words.starts, line_offsets)) > 0
        ]
    )
    return np.bincount(
        nonblank_keys[~run_start_mask(nonblank_keys)] // len(line_codes),
        minlength=len(words.offsets) - 1,
    )


def _compute_metrics(
    texts: pa.Array, window_words: int, repeat_words: int
) -> pa.StructArray:
    words = split_at(texts, WHITE_SPACE)
    continuation_offsets = np.flatnonzero(is_any_of(words.data, _CONTINUATION_BYTES))

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def merge_repeat_spans(min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge repeats of at least `min_words` words and return the spans' starts, ends and per-text offsets."""
        merged_starts, merged_ends = union(
            starts[ends - starts >= min_words], ends[ends - starts >= min_words]
        )
        return merged_starts, merged_ends, np.searchsorted(merged_starts, words.firsts)

    starts, ends = find_maximal_repeats(words.codes, words.firsts)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat,
        np.searchsorted(words.firsts, starts, "right") - 1,
        ends - starts,
    )
    window_starts, window_ends, window_offsets = merge_repeat_spans(window_words)
    span_starts, span_ends, span_offsets = merge_repeat_spans(repeat_words)
    word_starts = to_code_point_offsets(words.starts)
    word_ends = to_code_point_offsets(words.ends)
    cumulative_chars = lengths_to_offsets(word_ends - word_starts)
    text_starts = np.repeat(
        to_code_point_offsets(words.offsets[:-1] + 1), np.diff(span_offsets)
    )
    spans = [
        word_starts[span_starts] - text_starts,
        word_ends[span_ends - 1] - text_starts,
    ]
    metrics = {
        "n_words": np.diff(words.firsts),
        "word_chars": np.diff(cumulative_chars[words.firsts]),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(is_any_of(words.data, SYMBOLS)), words.offsets
            )
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": row_sums(window_ends - window_starts, window_offsets),
        "repeat_chars": row_sums(
            cumulative_chars[span_ends] - cumulative_chars[span_starts], span_offsets
        ),
        "longest_repeat": longest_repeat,
        "repeats": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


@dataclass(frozen=True)
class QualityRules:
    """Four quality rules that a text must pass. Words are split on ASCII whitespace and compared exactly.

    too_short       the text has fewer than `min_words` words
    repeated_words  over `max_window_percent` of its words are in repeats of at least `window_words` words
    repeated_text   over `max_covered_percent` of its word characters are in repeats of at least `repeat_words` words
    long_repeat     it repeats a passage of over `max_repeat_words` words

    The first two are the base rules. Every occurrence of a repeat counts, including the first and overlapping ones.

    Only `text` is read. Null and empty texts have no words and fail as too short. Long texts are never truncated.
    Identical texts get identical results, duplicate rows are preserved, and empty input returns no rows.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    repeat_words: int = 5
    max_covered_percent: int = 25
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if min(self.window_words, self.repeat_words) < 1:
            raise SettingsError("a repeat must have 1 word or more")

    def measure(self, text: Column | str = "text") -> Column:
        """Return a struct column of quality metrics. Characters are counted in code points.

        n_words, word_chars      number of words and of characters in them
        n_symbols, n_dup_lines   number of `SYMBOLS` and of non-blank lines that duplicate an earlier line
        n_repeat_words           number of words in repeats of at least `window_words` words
        repeat_chars, repeats    word characters in repeats of at least `repeat_words`, and their (start, end) spans
        longest_repeat           length of the longest repeat, in words
        """
        window_words = self.window_words
        repeat_words = self.repeat_words

        @arrow_udf(_METRICS_SCHEMA)
        def repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                    yield _compute_metrics(texts[chunk], window_words, repeat_words)

        return repetition(readable(text))

    def with_verdicts(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `quality` struct: `measure` metrics, `base_failed`, `kept` and the first `failed_rule`."""
        limit_arrow_batch_size(docs.sparkSession)
        base_rules = {
            "too_short": f"n_words < {self.min_words}",
            "repeated_words": f"100 * n_repeat_words > {self.max_window_percent} * n_words",
        }
        rules = base_rules | {
            "repeated_text": f"100 * repeat_chars > {self.max_covered_percent} * word_chars",
            "long_repeat": f"longest_repeat > {self.max_repeat_words}",
        }
        failed_rule_expr = f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in rules.items())} END"
        result_fields = f"{' OR '.join(base_rules.values())} AS base_failed, {failed_rule_expr} IS NULL AS kept, {failed_rule_expr} AS failed_rule"
        with_metrics = docs.select(
            struct_excluding(docs, "quality").alias("row"),
            self.measure().alias("found"),
        )
        return with_metrics.select("*", "found.*").selectExpr(
            "row.*", f"struct(found.*, {result_fields}) AS quality"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unchanged."""
        wrapped_docs = docs.select("text", struct_excluding(docs).alias("whole"))
        return self.with_verdicts(wrapped_docs).where("quality.kept").select("whole.*")
