"""Byte-level BPE encoding with a word cache, so that the tokenizer runs only on cache misses."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from pileon.errors import SettingsError
from pileon.llm.arrays import get_text_buffers
from pileon.llm.words import (
    WordCache,
    build_split_mask,
    split_words,
    find_splittable_byte_pairs,
)

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Words that the pre-tokenizer never splits: Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def _build_merge_ranks(tokenizer_json: bytes) -> tuple[dict[bytes, int], np.ndarray]:
    """Return a mapping from token bytes to merge rank, and an array of token ids indexed by rank."""
    model = json.loads(tokenizer_json)["model"]
    # Byte-level vocabularies map visible bytes to their own characters and the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]
    tokens += ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
    return ranks, np.array([model["vocab"][token] for token in tokens], "<u4")


def validate_byte_level_tokenizer(tokenizer_json: bytes) -> None:
    """Check that the tokenizer splits only on the standard byte-level pattern, so words can be encoded separately."""
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_boundary_flags = any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    has_whitespace_tokens = any(
        character.isspace()
        for token in spec["added_tokens"]
        for character in token["content"]
    )
    if (
        not is_standard
        or has_boundary_flags
        or has_whitespace_tokens
        or spec["normalizer"]
    ):
        raise SettingsError(
            "the tokenizer must be a byte-level BPE with the usual split pattern and no normaliser"
        )


class ByteLevelEncoder:
    """Encoder that produces the same ids as running the tokenizer on whole texts without adding special tokens.

    Texts are split only where the pre-tokenizer always splits: between an ASCII letter and a following ASCII
    non-letter, and around the last whitespace character before a word, which stays attached to it if it is a space.

    Uncached plain words are encoded by tiktoken using the tokenizer's merge order, which is several times faster. The
    results match as long as every token encodes to itself, which holds for a trained vocabulary.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        byte = np.arange(256)
        is_letter = np.isin(byte, list(string.ascii_letters.encode()))
        is_whitespace = np.isin(byte, list(string.whitespace.encode()))
        is_word_start = (byte > ord(" ")) & ~np.isin(
            byte,
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)],
        )
        self._last_space = np.outer(is_whitespace, is_word_start)
        self._apart = np.outer(is_letter, ~is_letter & (byte < 128)) | np.outer(
            is_whitespace & (byte != ord(" ")), is_word_start
        )
        self._apart &= find_splittable_byte_pairs(added_tokens)
        ranks, self._id_of_rank = _build_merge_ranks(tokenizer_json)
        self._merger = tiktoken.Encoding(
            "words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={}
        )
        self._ids = WordCache(self._ids_of_words)

    def _ids_of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(
            pa.array(words, pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        lengths = np.empty(len(words), np.int64)
        plain_ids, lengths[is_plain] = self._merged(compress(words, is_plain.tolist()))
        other_ids, lengths[~is_plain] = self._encoded(
            compress(words, (~is_plain).tolist())
        )
        ids = np.empty(lengths.sum(), "<u4")
        plain_id_mask = np.repeat(is_plain, lengths)
        ids[plain_id_mask], ids[~plain_id_mask] = plain_ids, other_ids
        return ids, lengths

    def _merged(self, words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words in one tiktoken call, terminating each with a null byte, which has rank 0."""
        ranks = np.array(
            self._merger.encode_ordinary(b"\0".join([*words, b""]).decode()), np.int64
        )
        return (
            self._id_of_rank[ranks[ranks > 0]],
            np.diff(np.flatnonzero(ranks == 0), prepend=-1) - 1,
        )

    def _encoded(self, words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in batched(map(bytes.decode, words), 512):
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(batch_ids))
            lengths.extend(map(len, batch_ids))
        return np.array(ids, "<u4"), np.array(lengths, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return the flattened token ids and per-text offsets."""
        data, offsets = get_text_buffers(texts)
        split_mask = build_split_mask(data, self._apart)
        after_space = build_split_mask(data, self._last_space)
        after_space[offsets] = False
        split_mask[:-1] |= after_space[1:]
        words, word_offsets = split_words(data, offsets, split_mask)
        ids, id_offsets = self._ids(words)
        return ids, id_offsets[word_offsets]
