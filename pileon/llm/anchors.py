"""Use minimisers to select a sparse set of suffixes sufficient to find every duplicate byte window.

A window's anchor is the position whose following bytes have the smallest hash (its minimiser). This depends only on
the window's content, so identical windows have their anchors at the same offset, and about thirty adjacent windows
share an anchor. A window can be a duplicate only if the `key_bytes` bytes at its anchor are also duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pileon.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    hash_spans,
    get_text_buffers,
    read_unaligned,
)

_CHUNK_BYTES = 2**16


class Anchors(NamedTuple):
    """The anchors in one chunk of `data`. Each anchor's windows span `behind` bytes before it to `ahead` bytes after."""

    data: np.ndarray
    at: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray
    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray

    def where(self, mask: np.ndarray) -> Anchors:
        return Anchors(self.data, *(column[mask] for column in self[1:]))


@dataclass(frozen=True)
class Window:
    size: int

    @property
    def key_bytes(self) -> int:
        return max(self.size * 2 // 5, 1)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.size - self.key_bytes

    def _choices(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position for the window starting at each byte. Ties resolve to the leftmost position."""
        ranks = read_unaligned(data, "<u8")[: len(data) - self.key_bytes + 1] << max(
            64 - 8 * self.key_bytes, 0
        )
        ranks *= GOLDEN_GAMMA
        ranks.view("<u4")[::2] = np.arange(len(ranks), dtype=np.uint32)
        span = 1
        while step := min(span, self.reach + 1 - span):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span = span + step
        return ranks.astype(np.int32)

    def anchors(self, texts: pa.Array) -> Iterator[Anchors]:
        """Yield the anchors of all windows contained in a single text. Memory use is independent of text length."""
        all_data, offsets = get_text_buffers(texts)
        for chunk_start in range(0, len(all_data) - self.size + 1, _CHUNK_BYTES):
            chunk = all_data[chunk_start : chunk_start + _CHUNK_BYTES + self.size - 1]
            bounds = offsets - chunk_start
            minimizers = self._choices(chunk)
            starts = np.flatnonzero(run_start_mask(minimizers))
            positions = minimizers[starts]
            last_starts = np.append(starts[1:], len(minimizers)) - 1
            rows = np.searchsorted(bounds, positions, "right") - 1
            starts = np.maximum(starts, bounds[rows])
            ends = np.minimum(last_starts + self.size, bounds[rows + 1])
            hashes = hash_spans(
                chunk, positions, np.full(len(positions), self.key_bytes)
            ).view(np.int64)
            yield Anchors(
                chunk,
                positions,
                positions - starts,
                ends - positions,
                rows,
                positions - bounds[rows],
                hashes,
            ).where(ends - starts >= self.size)
