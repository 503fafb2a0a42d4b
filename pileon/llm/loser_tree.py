"""Merge sorted string runs with a loser tree that skips known common prefixes (Bingmann et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

Run = Iterator[tuple[bytes, int]]


def decode_front_coded(
    prefix_lengths: Iterable[int], lengths: Iterable[int], suffixes: bytes, width: int
) -> Run:
    """Yield each string of a front-coded run, zero-padded to `width`, and the prefix length shared with the previous."""
    string, offset = b"", 0
    for prefix_length, length in zip(prefix_lengths, lengths):
        end = offset + length - prefix_length if length > prefix_length else offset
        string = (string[:prefix_length] + suffixes[offset:end]).ljust(width, b"\0")
        offset = end
        yield string, prefix_length


def merge_runs(runs: list[Run], width: int) -> Iterator[tuple[int, int]]:
    """Yield each string's run index and LCP with the previous string, in merged order. Runs must be non-empty.

    Each tree node stores the loser of its comparison and the length of its longest common prefix (LCP) with the winner.
    Of two strings, the one with the longer LCP with the last output sorts first. Bytes are compared only when the LCPs
    are equal, and then only beyond that prefix.
    """
    n_runs = len(runs)
    heads = [next(run)[0] for run in runs]

    def compare_heads(left: int, right: int, known_lcp: int) -> tuple[int, int, int]:
        left_suffix = int.from_bytes(heads[left][known_lcp:])
        right_suffix = int.from_bytes(heads[right][known_lcp:])
        pair_lcp = width - ((left_suffix ^ right_suffix).bit_length() + 7) // 8
        return (
            (left, right, pair_lcp)
            if left_suffix <= right_suffix
            else (right, left, pair_lcp)
        )

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    loser_lcps = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1], 0
        )
    winner, lcp = (winners[1], 0) if runs else (0, -1)
    while lcp >= 0:
        yield winner, lcp
        heads[winner], lcp = next(runs[winner], (b"", -1))
        node = (winner + n_runs) // 2
        while node:
            if loser_lcps[node] > lcp:
                winner, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    winner,
                    loser_lcps[node],
                    lcp,
                )
            elif loser_lcps[node] == lcp >= 0:
                winner, losers[node], loser_lcps[node] = compare_heads(
                    winner, losers[node], lcp
                )
            node //= 2
