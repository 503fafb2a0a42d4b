"""Split texts at boundaries that no token can span, and process each distinct fragment only once.

These fragments ("words") repeat so often that caching them avoids most of the tokenization work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pileon.llm.arrays import (
    to_binary_array,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
    read_unaligned,
)

SPACE_MARK = "▁"
_CACHE_SLOTS = 2**21


def get_normal_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each normal (non-special) piece to its ID, replacing the whitespace marker with a space."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in ids
    }


def find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that can be split without breaking a piece or a UTF-8 character."""
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        splittable[pair] = False
    return splittable


def build_split_mask(data: np.ndarray, splittable_pairs: np.ndarray) -> np.ndarray:
    """Return a mask over positions 0 to len(data), true where `splittable_pairs` marks the two adjacent bytes."""
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:] = splittable_pairs.T.ravel()[read_unaligned(data, "<u2")]
    return split_mask


def split_words(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split all texts into a flat array of words, and return it with each text's offset into that array."""
    split_mask[offsets] = True
    bounds = np.flatnonzero(split_mask)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


class WordCache:
    """Caches the result of `compute` for each word, in flat arrays of about `capacity` bytes.

    `compute` takes a list of words and returns a flat array of their values and the number of values per word. A word
    is recomputed after a hash collision evicts it or the cache is cleared. Neither affects the results.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        capacity: int = 2**24,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._clear()

    def _clear(self) -> None:
        """Reset every slot to the empty word, a sentinel that never occurs in a text."""
        self._slots, self._words = np.zeros(_CACHE_SLOTS, np.int32), pa.array([b""])
        self._values, self._offsets = self._compute([])[0], np.zeros(2, np.int32)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all `words` and their offsets."""
        if self._words.nbytes + self._values.nbytes > self._capacity:
            self._clear()
        encoded = words.dictionary_encode()
        data, bounds = get_text_buffers(encoded.dictionary)
        slots = hash_spans(data, bounds[:-1], np.diff(bounds)).view(np.int64) & (
            _CACHE_SLOTS - 1
        )
        entry_ids = self._slots[slots]
        is_miss = pc.not_equal(
            self._words.take(entry_ids), encoded.dictionary
        ).to_numpy(zero_copy_only=False)
        entry_ids[is_miss] = self._slots[slots[is_miss]] = self._added(
            encoded.dictionary.filter(is_miss)
        )
        codes = encoded.indices.to_numpy()
        starts = self._offsets[entry_ids]
        lengths = (self._offsets[entry_ids + 1] - starts)[codes]
        return self._values[concat_ranges(starts[codes], lengths)], lengths_to_offsets(
            lengths
        )

    def _added(self, words: pa.Array) -> np.ndarray:
        values, lengths = self._compute(words.to_numpy(zero_copy_only=False).tolist())
        self._offsets = np.concatenate(
            [self._offsets, len(self._values) + np.cumsum(lengths)], dtype=np.int32
        )
        self._words, self._values = pa.concat_arrays(
            [self._words, words]
        ), np.concatenate([self._values, values])
        return np.arange(len(self._words) - len(words), len(self._words))
