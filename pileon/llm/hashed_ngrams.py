"""Compute the CRC-32 of every word n-gram without building the n-gram strings.

CRCs are linear, so the CRC of an n-gram extended by one word can be derived from their two CRCs and the word's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np

from pileon.llm.splitting import Words

_WORDS_PER_BATCH = 2**18
_CRC_TABLE_BYTES = 32

# Contribution of each of a CRC's four bytes after appending n bytes of text, indexed by [byte][256 * n + value].
_CRC_SHIFT_TABLE = np.array(
    [
        [
            crc32(bytes(n), value << shift) ^ crc32(bytes(n))
            for n in range(_CRC_TABLE_BYTES)
            for value in range(256)
        ]
        for shift in (0, 8, 16, 24)
    ],
    np.uint32,
)


def iter_ngram_crcs(
    words: Words, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (text indices, CRC-32s) for all space-joined n-grams of 1 to `max_words` words."""
    vocab = words.vocabulary.to_numpy(zero_copy_only=False)
    space_crc = crc32(b" ")
    word_crcs = np.fromiter(map(crc32, vocab), np.uint32, len(vocab))
    space_prefixed_crcs = np.array(
        [crc32(word, space_crc) for word in vocab], np.uint32
    )

    def extend_crcs(crcs: np.ndarray, positions: np.ndarray) -> np.ndarray:
        codes = words.codes[positions]
        added_bytes = words.ends[positions] - words.starts[positions] + 1
        extended_crcs = space_prefixed_crcs[codes]
        table_offsets = 256 * added_bytes
        for byte_idx, shift_table in enumerate(_CRC_SHIFT_TABLE):
            extended_crcs ^= shift_table.take(
                table_offsets + (crcs >> 8 * byte_idx & 255), mode="clip"
            )
        for i in np.flatnonzero(added_bytes >= _CRC_TABLE_BYTES):
            extended_crcs[i] = crc32(b" " + vocab[codes[i]], crcs[i])
        return extended_crcs

    for positions, text_idx in words.slices(_WORDS_PER_BATCH):
        text_indices, crcs = [text_idx], [word_crcs[words.codes[positions]]]
        for _ in range(max_words - 1):
            has_next_word = positions + 1 < words.firsts[text_indices[-1] + 1]
            positions = positions[has_next_word] + 1
            text_indices.append(text_indices[-1][has_next_word])
            crcs.append(extend_crcs(crcs[-1][has_next_word], positions))
        yield np.concatenate(text_indices), np.concatenate(crcs)
