"""Subword segmentation lattice for a batch of words, with the forward-backward algorithm in log space."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lapledger.llm.kernels.arrays import mark_group_starts, flatten_bytes, sum_segments

# Very few segments are longer than this, so vectorizing beyond this depth does not pay off.
_ARRAY_DEPTH = 64


class PieceTrie:
    """Trie for matching vocabulary pieces in a buffer. Every byte must be a piece, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        # This node order keeps the (parent, byte) keys sorted, and each key's index is the ID of its child node.
        self._keys = np.array(
            [
                nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1
                for prefix in nodes
            ],
            np.int64,
        )
        self._pieces = np.full(len(nodes), -1)
        self._pieces[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start positions and piece IDs of all matches, grouped by piece length starting at 1."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64) + 1
        matches = []
        while len(starts):
            pieces = self._pieces[nodes]
            matches.append((starts[pieces >= 0], pieces[pieces >= 0]))
            n_in_bounds = np.searchsorted(starts, len(data) - len(matches))
            starts = starts[:n_in_bounds]
            keys = nodes[:n_in_bounds] << 8 | data[starts + len(matches)]
            nodes = np.searchsorted(self._keys, keys)
            in_trie = self._keys.take(nodes, mode="clip") == keys
            starts, nodes = starts[in_trie], nodes[in_trie]
        return matches


class Lattice:
    """All segmentations of a batch of words, each prefixed with a space. No piece contains an inner space.

    A position that no piece spans is a cut point: every path passes through it. Cut points split the lattice into
    short independent segments, which the forward and backward passes process in lockstep, one byte at a time.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probs: np.ndarray) -> None:
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        self._offsets = offsets + np.arange(len(offsets))
        matches_by_length = trie.occurrences(data)
        positions = np.arange(len(data) + 1)
        max_ends = np.zeros(len(positions), np.int64)
        for length, (starts, _) in enumerate(matches_by_length, 1):
            max_ends[starts + 1] = starts + length
        self._is_cut = np.maximum.accumulate(max_ends) == positions
        depths = positions - np.maximum.accumulate(np.where(self._is_cut, positions, 0))

        starts, pieces = (np.concatenate(column) for column in zip(*matches_by_length))
        ends = np.concatenate(
            [
                match_starts + length
                for length, (match_starts, _) in enumerate(matches_by_length, 1)
            ]
        )
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(depths, kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        self._weights = log_probs[self._pieces]
        self._n_pieces = len(log_probs)
        # Within one step, edges have the same depth and length, so no two of them share a start or an end.
        self._n_shallow = np.count_nonzero(depths < _ARRAY_DEPTH)
        step_starts = np.flatnonzero(
            mark_group_starts(depths[order], self._ends - self._starts)[
                : self._n_shallow
            ]
        )
        self._steps = [
            slice(start, end)
            for start, end in pairwise([*step_starts.tolist(), self._n_shallow])
        ]
        # Forward scores: the log of the total probability of all paths from the previous cut point to each position.
        self._forward = np.full(len(positions), -np.inf)
        self._take_steps(self._forward, self._steps, self._starts, self._ends)
        self._take_edges(
            self._forward, range(self._n_shallow, len(order)), self._starts, self._ends
        )

    def _take_steps(
        self,
        scores: np.ndarray,
        steps: list[slice],
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        for step in steps:
            path_scores = self._leaving(scores, sources[step]) + self._weights[step]
            scores[targets[step]] = np.logaddexp(scores[targets[step]], path_scores)

    def _take_edges(
        self, scores: np.ndarray, edges: range, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        scores = scores.data
        sources = sources.data
        targets = targets.data
        weights = self._weights.data
        is_cut = self._is_cut.data
        for edge in edges:
            source, target = sources[edge], targets[edge]
            new = weights[edge] + (0.0 if is_cut[source] else scores[source])
            old = scores[target]
            scores[target] = max(new, old) + math.log1p(math.exp(-abs(new - old)))

    def _leaving(self, scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(self._is_cut[positions], 0.0, scores[positions])

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        return sum_segments(
            np.where(self._is_cut, self._forward, 0.0)[1:], self._offsets, np.float64
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by ``word_counts``."""
        backward = np.full(len(self._is_cut), -np.inf)
        self._take_edges(
            backward,
            range(self._n_shallow, len(self._starts))[::-1],
            self._ends,
            self._starts,
        )
        self._take_steps(backward, self._steps[::-1], self._ends, self._starts)
        cut_points = np.flatnonzero(self._is_cut)
        log_z = np.repeat(self._forward[cut_points[1:]], np.diff(cut_points))
        scores = (
            self._leaving(self._forward, self._starts)
            + self._weights
            + self._leaving(backward, self._ends)
        )
        counts = (
            np.exp(scores - log_z[self._starts])
            * np.repeat(word_counts, np.diff(self._offsets))[self._starts]
        )
        return np.bincount(self._pieces, counts, self._n_pieces)
