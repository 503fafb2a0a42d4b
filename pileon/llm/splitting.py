"""Split a batch of texts into words on ASCII separators and dictionary-encode the words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pileon.llm.arrays import to_binary_array, lengths_to_offsets, get_text_buffers


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `byte_values`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(value in byte_values for value in range(256))),
        bool,
    )


class Words(NamedTuple):
    """A batch of texts split into dictionary-encoded words.

    `data` holds the bytes of all texts, each prefixed with a newline, and `offsets` holds those newlines' positions.
    Word i is `data[starts[i]:ends[i]]`, or equivalently `vocabulary[codes[i]]`. `firsts` holds each text's word offset.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def slices(self, chunk_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and their corresponding text indices in chunks of at most `chunk_size` words."""
        for start in range(0, len(self.codes), chunk_size):
            word_indices = np.arange(start, min(start + chunk_size, len(self.codes)))
            yield word_indices, np.searchsorted(self.firsts, word_indices, "right") - 1


def split_at(texts: pa.Array, separators: bytes) -> Words:
    """Split `texts` into words on `separators` and newlines. `texts` must not contain nulls."""
    data, offsets = get_text_buffers(pc.binary_replace_slice(texts, 0, 0, "\n"))
    in_word = ~is_any_of(data, separators + b"\n")
    boundaries = np.flatnonzero(np.diff(in_word, append=False))
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return Words(
        data,
        offsets,
        starts,
        ends,
        word_offsets,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
