"""Subword segmentation lattices and the forward-backward algorithm in log space.

See Kudo, "Subword regularization", ACL 2018. Strings and vocabulary pieces are UTF-8 bytes, and every single byte
is a piece, so every string has at least one segmentation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class PieceTrie:
    """A vocabulary trie in sorted arrays. Edge keys are ``256 * node + byte``; edge ``i`` leads to ``targets[i]``."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminal_nodes.append(node)
        self.edges, self.targets = np.array(sorted(children.items())).T.copy()
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))


class Lattice:
    """Segmentation lattices for a batch of strings, with a node per byte boundary and an arc per matching piece."""

    def __init__(self, trie: PieceTrie, strings: Sequence[bytes]) -> None:
        node_counts = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        self._last = np.cumsum(node_counts) - 1
        self._first = self._last - node_counts + 1
        self._string_of = np.repeat(np.arange(len(strings)), node_counts)
        next_byte = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        has_next_byte = np.ones(len(next_byte), bool)
        has_next_byte[self._last] = False

        arcs = []
        begin = end = np.flatnonzero(has_next_byte)
        state = np.zeros(len(begin), np.int64)
        while len(begin):
            edge_key = 256 * state + next_byte[end]
            edge = np.minimum(
                np.searchsorted(trie.edges, edge_key), len(trie.edges) - 1
            )
            is_match = (trie.edges[edge] == edge_key) & has_next_byte[end]
            begin = begin[is_match]
            end = end[is_match] + 1
            state = trie.targets[edge[is_match]]
            piece = trie.piece_at[state]
            arcs.append((begin[piece >= 0], end[piece >= 0], piece[piece >= 0]))
        self._begin, self._end, self._piece = map(np.concatenate, zip(*arcs))

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each string's probability, summed over all its segmentations."""
        return self._sweep(self._first, self._begin, self._end, log_probs)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, string_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighting strings by ``string_counts``."""
        forward = self._sweep(self._first, self._begin, self._end, log_probs)
        backward = self._sweep(self._last, self._end, self._begin, log_probs)
        string_ids = self._string_of[self._begin]
        arc_log_probs = (
            forward[self._begin] + log_probs[self._piece] + backward[self._end]
        )
        arc_counts = (
            np.exp(arc_log_probs - forward[self._last][string_ids])
            * string_counts[string_ids]
        )
        return np.bincount(self._piece, arc_counts, minlength=len(log_probs))

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over paths from its origin, advancing all strings one byte at a time."""
        depth = np.abs(sources - origins[self._string_of[sources]])
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = log_probs[self._piece[order]]
        log_sums = np.full(len(self._string_of), -np.inf)
        log_sums[origins] = 0
        start = 0
        for stop in np.cumsum(np.bincount(depth)).tolist():
            reached = targets[start:stop]
            log_sums[reached] = np.logaddexp(
                log_sums[reached], log_sums[sources[start:stop]] + weights[start:stop]
            )
            start = stop
        return log_sums
