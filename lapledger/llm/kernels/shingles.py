"""Set similarity join kernels: shingling, signatures for candidate generation, and pairwise comparison in a tile."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.kernels.arrays import (
    mark_group_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    concat_ranges,
)
from lapledger.llm.kernels.words import ngrams, split_words

# Band ``b`` holds the set sizes with bit length ``b``. A signature stores its band in its lowest bits.
N_BANDS = 32

_BITS_PER_DIFFERENCE = 16


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    # Zero-pad short texts so that each yields a single shingle containing all of its words.
    padding = np.where(lengths > 0, np.maximum(n_words - lengths, 0), 0)
    if padding.any():
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    shingles, rows, _ = ngrams(hashes, lengths_to_offsets(lengths + padding), n_words)
    row_ids = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(rows, row_ids).tolist()):
        shingles[start:end].sort()
    is_distinct = mark_group_starts(shingles, rows)
    return shingles[is_distinct], np.searchsorted(rows[is_distinct], row_ids)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _max_differences(
    smaller_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the maximum size of the symmetric difference of two sets that meet the threshold."""
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def count_extra_signatures(bands: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many signatures each band's sets get beyond the minimum needed to guarantee one match."""
    return (_max_differences((1 << bands) - 1, threshold) + 1) // 4


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and per-set offsets. Sets that meet the threshold share more than ``count_extra_signatures``.

    Two sets are matched in the size band of the smaller one. Each band splits the hash range into a fixed number of
    partitions, and ``d`` differences affect at most ``d`` of them. With its partitions ordered by size and index, a set
    therefore shares ``k`` of its first ``d + k`` with every similar set. A signature hashes one such partition.
    """
    sizes = np.diff(offsets)
    min_bands = _get_size_band(-(-sizes * threshold.numerator // threshold.denominator))
    n_bands = np.where(sizes > 0, _get_size_band(sizes) - min_bands + 1, 0)
    band_offsets = lengths_to_offsets(n_bands)
    set_ids = offsets_to_segment_ids(band_offsets)
    bands = concat_ranges(min_bands, n_bands)
    max_sizes = (1 << bands) - 1
    n_parts = (_max_differences(max_sizes, threshold) + 1) * 3 // 2
    n_signatures = (
        _max_differences(np.minimum(sizes[set_ids], max_sizes), threshold)
        + 1
        + count_extra_signatures(bands, threshold)
    )

    part_offsets = lengths_to_offsets(n_parts)
    members = shingles[concat_ranges(offsets[set_ids], sizes[set_ids])]
    part_ids = (members >> 32).astype(np.int64) * np.repeat(
        n_parts, sizes[set_ids]
    ) >> 32
    part_sizes = np.bincount(
        part_ids + np.repeat(part_offsets[:-1], sizes[set_ids]),
        minlength=part_offsets[-1],
    )
    part_sums = sum_segments(members, lengths_to_offsets(part_sizes), np.uint64)

    size_order = np.argsort(
        (offsets_to_segment_ids(part_offsets) << 32) - part_sizes, kind="stable"
    )
    selected = size_order[concat_ranges(part_offsets[:-1], n_signatures)]
    hashes = mix64(
        part_sums[selected]
        + mix64(selected - np.repeat(part_offsets[:-1], n_signatures))
    ).view(np.int64)
    return (
        hashes & -N_BANDS | np.repeat(bands, n_signatures),
        lengths_to_offsets(n_signatures)[band_offsets],
    )


class Tile:
    """A block of shingle sets from one size band, each with an XOR bitmap in which every shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is at most the size of their sets'
    symmetric difference. This gives an upper bound on the overlap.
    """

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> None:
        self._shingles, self._offsets = shingles, offsets
        self._sizes = np.diff(offsets)
        self._needed = threshold.numerator
        self._of = threshold.numerator + threshold.denominator
        n_bits = (
            64
            << (
                _BITS_PER_DIFFERENCE
                * _max_differences(int(self._sizes.max()), threshold)
                // 64
            ).bit_length()
        )
        bits = (shingles[offsets[0] : offsets[-1]] % n_bits).astype(
            np.int64
        ) + offsets_to_segment_ids(offsets) * n_bits
        flip_counts = np.zeros(len(self._sizes) * n_bits, np.uint8)
        np.add.at(flip_counts, bits, np.uint8(1))
        self._bitmaps = (
            np.packbits(flip_counts & 1).view(np.uint64).reshape(len(self._sizes), -1)
        )

    def candidates(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` that pass the bitmap filter for ``row``, by ascending Hamming distance."""
        distances = np.bitwise_count(
            self._bitmaps[other_rows] ^ self._bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        sizes = self._sizes[other_rows]
        total_sizes = sizes + self._sizes[row]
        max_overlap = np.minimum(
            (total_sizes - distances) // 2, np.minimum(sizes, self._sizes[row])
        )
        is_candidate = max_overlap * self._of >= total_sizes * self._needed
        return other_rows[is_candidate][np.argsort(distances[is_candidate])]

    def similarity(self, row: int, other_row: int) -> float | None:
        """Return the exact Jaccard similarity of two rows' shingle sets, or ``None`` if it is below the threshold."""
        left, right = (
            self._shingles[self._offsets[i] : self._offsets[i + 1]]
            for i in (row, other_row)
        )
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        total_size = len(left) + len(right)
        return (
            overlap / (total_size - overlap)
            if overlap * self._of >= total_size * self._needed
            else None
        )

    def links(
        self, labels: np.ndarray, n_left: int, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(row, other_row, similarity)`` for pairs of similar rows with different ``labels``.

        The first ``n_left`` rows are compared with the rest, or with each other if there are no other rows.
        With ``spanning``, already connected rows are skipped, giving a spanning forest with fewer edges than rows.
        """
        labels = labels.copy()
        for row in range(n_left):
            start = n_left if n_left < len(labels) else row + 1
            other_rows = start + np.flatnonzero(labels[start:] != labels[row])
            for other_row in (
                self.candidates(row, other_rows) if len(other_rows) else ()
            ):
                if labels[other_row] != labels[row] and (
                    similarity := self.similarity(row, other_row)
                ):
                    yield row, other_row, similarity
                    if spanning:
                        labels[labels == labels[other_row]] = labels[row]
