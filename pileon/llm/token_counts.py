"""Compute exact token counts for every prefix of a text, so truncation and token budget checks need no re-encoding.

A BPE token sequence is the encoding of its text if and only if every adjacent pair, encoded in isolation, yields the
same two tokens. The last token of a prefix is therefore the unique piece ending there that can follow the last token
of the prefix before that piece, and the count is that shorter prefix's count plus one. Counts are not monotonic: a
longer prefix can have fewer tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    element_at,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from pileon.errors import SettingsError
from pileon.llm.arrays import iter_chunk_slices, get_text_buffers
from pileon.llm.frames import cache_per_worker, readable, read_tokenizer_file
from pileon.llm.words import (
    SPACE_MARK,
    WordCache,
    build_split_mask,
    get_normal_piece_ids,
    split_words,
    find_splittable_byte_pairs,
)

_CHUNK_BYTES = 2**20


class PrefixCounter:
    """Counts the tokens in every prefix of a text using dynamic programming.

    Requires a SentencePiece BPE model with byte fallback and no text normalisation.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._ids = get_normal_piece_ids(self._model)
        self._unspanned = find_splittable_byte_pairs(self._ids)
        self._matcher = ahocorasick.Automaton()
        for piece in self._ids:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._may_follow = lru_cache(2**18)(self._stay_apart)
        self._steps = WordCache(self._steps_of_words)

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether the concatenated pieces encode back to the same tokens.

        The leading newline separates the pair from the dummy prefix space that the model adds to every text.
        """
        expected_ids = (
            [self._ids[prev_piece], self._ids[piece]]
            if prev_piece
            else [self._ids[piece]]
        )
        return self._model.encode(f"\n{prev_piece}{piece}")[2:] == expected_ids

    def _prefix_counts(self, word: str) -> list[int]:
        last_pieces = [""] * (len(word) + 1)
        for end, piece in self._matcher.iter(word):
            if not last_pieces[end + 1] and self._may_follow(
                last_pieces[end + 1 - len(piece)], piece
            ):
                last_pieces[end + 1] = piece
        counts = [0]
        for character, piece in zip(word, last_pieces[1:]):
            counts.append(
                counts[-len(piece)] + 1
                if piece
                else counts[-1] + len(character.encode())
            )
        return counts

    def _steps_of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta for each character of each word, along with the word lengths."""
        counts = np.fromiter(
            (count for word in words for count in self._prefix_counts(word.decode())),
            np.int64,
        )
        lengths = np.diff(np.flatnonzero(counts == 0), append=len(counts)) - 1
        return np.diff(counts, prepend=0)[counts > 0].astype(np.int8), lengths

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts for the first 0, 1, 2, ... characters of each text."""
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = get_text_buffers(prefixed_texts)
        words, word_offsets = split_words(
            data, offsets, build_split_mask(data, self._unspanned)
        )
        deltas, delta_offsets = self._steps(words)
        list_offsets = delta_offsets[word_offsets]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(
            counts[list_offsets[:-1]] - deltas[list_offsets[:-1]], np.diff(list_offsets)
        )
        counts[list_offsets[:-1]] = 0
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), counts)


def _validate_bpe_model(model_proto: bytes) -> None:
    model = SentencePieceProcessor(model_proto=model_proto)
    probe = " Aa  ﬁ\n\U0010fffd"
    if model.decode(model.encode(probe)) != probe or model.encode(
        "\n", out_type=str
    ) != [SPACE_MARK, "<0x0A>"]:
        raise SettingsError(
            "prefix counts need a BPE model with byte fallback that leaves text as it is"
        )


def with_prefix_counts(
    docs: DataFrame,
    model: str = "piece_bpe_32k.model",
    *,
    text: str = "text",
    into: str = "prefix_tokens",
) -> DataFrame:
    """Add or replace the column `into` with an array whose element n is the token count of the first n characters.

    Preserves all rows and requires no shuffle. Null text is treated as empty and has no tokens. No special tokens are
    added, and strings such as `<s>` are treated as plain text.
    """
    model_proto = read_tokenizer_file(model)
    _validate_bpe_model(model_proto)
    get_counter = cache_per_worker(docs.sparkSession, PrefixCounter, model_proto)

    @arrow_udf("array<int>")
    def prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
                yield get_counter()(texts[chunk_slice])

    return docs.withColumn(into, prefix_counts(readable(text)))


def total_tokens(prefix_counts: Column | str) -> Column:
    return element_at(prefix_counts, -1).cast("long")


def tokens_in_prefix(prefix_counts: Column | str, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to `num_chars` characters."""
    return get(
        prefix_counts, least(lit(num_chars), size(prefix_counts) - 1).cast("int")
    ).cast("long")


def longest_prefix_within(
    prefix_counts: Column | str, max_tokens: Column | int
) -> Column:
    """Return the character length of the longest prefix that fits in `max_tokens`, which must be non-negative."""
    position_from_end = array_position(
        reverse(transform(prefix_counts, lambda count: count <= max_tokens)), True
    )
    return size(prefix_counts) - when(
        total_tokens(prefix_counts) <= max_tokens, 1
    ).otherwise(position_from_end)
