"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from itertools import batched, chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pileon.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    get_text_buffers,
)
from pileon.llm.words import (
    build_split_mask,
    get_normal_piece_ids,
    split_words,
    find_splittable_byte_pairs,
)

_CHUNK_BYTES = 256
_SEARCH_BATCH_SIZE = 2**18


class Vocabulary:
    """A byte-level SentencePiece vocabulary. IDs 0 to 255 are the single bytes, so any text can be segmented."""

    def __init__(self, model_file: bytes) -> None:
        pieces = get_normal_piece_ids(SentencePieceProcessor(model_proto=model_file))
        multibyte_pieces = [
            piece.encode() for piece in pieces if len(piece.encode()) > 1
        ]
        self.lengths = np.array([1] * 256 + [len(piece) for piece in multibyte_pieces])
        self._unspanned = find_splittable_byte_pairs(pieces)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(multibyte_pieces, 256):
            self._matcher.add_word(piece.decode("latin-1"), piece_id)
        self._matcher.make_automaton()

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Lowercase and split texts at boundaries no piece spans, so a text's probability factorises over its words."""
        data, offsets = get_text_buffers(pc.utf8_lower(texts))
        return split_words(data, offsets, build_split_mask(data, self._unspanned))

    def occurrences(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-byte index and piece ID of every piece occurrence in `data`."""
        matches = np.fromiter(
            chain.from_iterable(self._matcher.iter(data.decode("latin-1"))), np.int32
        )
        end_indices = np.concatenate(
            [np.arange(len(data), dtype=np.int32), matches[::2]]
        )
        return end_indices, np.concatenate(
            [np.frombuffer(data, np.uint8), matches[1::2]]
        )


class Lattice:
    """A segmentation graph with a node for each byte offset in each word and an edge for each matching piece."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths + 1)
        self._nodes = offsets[-1]
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        end_indices, pieces = vocabulary.occurrences(b"".join(words))
        word_indices = row_indices(lengths)[end_indices]
        heads = end_indices + word_indices + 1
        tails = heads - vocabulary.lengths[pieces]
        in_word = tails >= self._first[word_indices]
        self.word = word_indices[in_word]
        self.piece = pieces[in_word]
        self._tail = tails[in_word]
        self._head = heads[in_word]

    def _add_paths(
        self,
        sums: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Propagate the log-space `sums` along edges in order of target `depth`, vectorised across all words."""
        order = np.argsort(depth * self._nodes + target)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(depth[order])), len(order)]
        ):
            edges = order[start:end]
            groups = np.flatnonzero(run_start_mask(target[edges]))
            sums[target[edges[groups]]] = np.logaddexp.reduceat(
                sums[source[edges]] + weights[edges], groups
            )
        return sums

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        origin: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from each word's `origin` to each node."""
        sums = np.zeros((self._nodes, *weights.shape[1:]))
        return self._add_paths(
            sums, source, target, np.abs(target - origin[self.word]), weights
        )

    def transfers(self, weights: np.ndarray, overlap: int) -> np.ndarray:
        """Return each word's log transfer matrix: exit node among its first `overlap` nodes to its last `overlap`."""
        sums = np.full((self._nodes, overlap, weights.shape[1]), -np.inf)
        positions = np.arange(overlap)
        sums[self._first[:, None] + positions, positions] = 0
        depth = self._head - self._first[self.word]
        edges = (
            values[depth >= overlap]
            for values in (self._tail, self._head, depth, weights[:, None])
        )
        return self._add_paths(sums, *edges)[self._last[:, None] - positions[::-1]]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood with the forward algorithm, given a row of log-probabilities per edge."""
        return self._sweep(self._tail, self._head, self._first, weights)[self._last]

    def edge_shares(self, weights: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each edge with the forward-backward algorithm."""
        forward = self._sweep(self._tail, self._head, self._first, weights)
        backward = self._sweep(self._head, self._tail, self._last, weights)
        return np.exp(
            forward[self._tail]
            + weights
            + backward[self._head]
            - forward[self._last][self.word]
        )


def long_word_likelihoods(
    vocabulary: Vocabulary, word: bytes, log_probabilities: np.ndarray, max_cells: int
) -> np.ndarray:
    """Compute `Lattice.log_likelihoods` for one word of any length, keeping about `max_cells` sums in memory.

    The word is split into chunks whose overlap covers the longest matching piece. Chunks are processed in batches, and
    the forward sums are propagated between overlaps by each chunk's transfer matrix, so every segmentation is counted.
    """
    max_piece_length = int(vocabulary.lengths.max())
    starts = range(0, len(word), _SEARCH_BATCH_SIZE)
    matches = (
        vocabulary.occurrences(
            word[start : start + _SEARCH_BATCH_SIZE + max_piece_length]
        )[1]
        for start in starts
    )
    overlap = max(int(vocabulary.lengths[pieces].max()) for pieces in matches)
    prefix_lattice = Lattice(vocabulary, [word[:end] for end in range(overlap)])
    sums = prefix_lattice.log_likelihoods(log_probabilities[prefix_lattice.piece])
    chunk_size = _CHUNK_BYTES + overlap - 1
    chunks = (
        word[start : start + chunk_size]
        for start in range(0, len(word) - overlap + 1, _CHUNK_BYTES)
    )
    for batch in batched(chunks, max(max_cells // (chunk_size * sums.size), 1)):
        lattice = Lattice(vocabulary, list(batch))
        for transfer in lattice.transfers(log_probabilities[lattice.piece], overlap):
            sums = np.logaddexp.reduce(transfer + sums, axis=1)
    return sums[-1]
