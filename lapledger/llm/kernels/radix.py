"""Depth-limited most-significant-digit radix sort of suffixes, and bucket keys for partitioning them across tasks.

A *window* is a suffix truncated to that depth. Its *anchor* is its minimizer: the position among its first
``anchor_range`` bytes where the following bytes have the lowest hash. Equal windows therefore have the same *anchor
offset*. Adjacent windows usually share an anchor and are processed together as a *run*.
"""

from typing import NamedTuple

import numpy as np

from lapledger.llm.kernels.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    sliding_byte_view,
    mark_group_starts,
    mix64,
    concat_ranges,
    hash_spans,
)

DIGIT_BYTES = 40

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of consecutive windows, stored as the start position, window count and anchor position of each run."""

    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def pick(self, selector: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(values[selector] for values in self))

    def plus(self, other: "Runs") -> "Runs":
        """Concatenate these runs with ``other``."""
        return Runs(*(np.concatenate(values) for values in zip(self, other)))


def compute_anchor_range(depth: int) -> int:
    """Return the number of possible anchor offsets: a power of two leaving a third of the window after any anchor."""
    return 1 << max((2 * depth // 3).bit_length() - 1, 0)


def find_anchored_runs(data: np.ndarray, text_offsets: np.ndarray, depth: int) -> Runs:
    """Return runs of all windows that cross no text boundary. ``text_offsets`` may extend past both ends of ``data``."""
    anchor_range = compute_anchor_range(depth)
    n_windows = len(data) - depth + 1
    positions = np.arange(n_windows + anchor_range - 1, dtype=np.uint64)
    minimizers = (
        sliding_byte_view(data, "<u8")[: len(positions)]
        & LOW_BYTE_MASKS[min(8, depth - anchor_range + 1)]
    ) * GOLDEN_GAMMA
    minimizers &= ~_LOW_32_MASK
    minimizers |= positions
    for level in range(anchor_range.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << level)], minimizers[1 << level :])

    is_run_start = mark_group_starts(minimizers)
    boundaries = np.concatenate([text_offsets, text_offsets - depth + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
    starts = np.flatnonzero(is_run_start)
    runs = Runs(
        starts,
        np.diff(starts, append=n_windows),
        (minimizers[starts] & _LOW_32_MASK).astype(np.int64),
    )
    return runs.pick(
        starts + depth <= text_offsets[np.searchsorted(text_offsets, starts, "right")]
    )


def compute_buckets(data: np.ndarray, runs: Runs, depth: int, width: int) -> np.ndarray:
    """Return the bucket key (leading digit) of each run. Equal windows get equal keys.

    A run's anchor offsets must fall within one bin of size ``width``. The key hashes the bin index and the bytes around
    the anchor that are common to every window with an anchor offset in that bin.
    """
    bins = (runs.anchors - runs.firsts) // width
    span_hashes = hash_spans(
        data, runs.anchors - bins * width, np.full(len(bins), depth - width + 1)
    )
    return mix64(span_hashes + mix64(bins)).view(np.int64)


def group_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, leading_digits: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by ``leading_digits``, then by their first ``depth`` bytes, and keep duplicates.

    Each pass sorts every group of ties by its next digit. Singleton groups are excluded from later passes.
    Returns the start positions of the duplicate suffixes in sorted order, and a mask marking the first of each group.
    """
    order = np.argsort(leading_digits, kind="stable")
    starts, is_group_start = _drop_singletons(
        starts[order], mark_group_starts(leading_digits[order])
    )
    digit_bytes = min(DIGIT_BYTES, depth)
    digit_view = sliding_byte_view(data, f"S{digit_bytes}")
    for byte_offset in range(0, depth, digit_bytes):
        digits = digit_view[starts + min(byte_offset, depth - digit_bytes)]
        splits = mark_group_starts(digits) & ~is_group_start
        if not splits.any():
            continue
        group_ids = np.cumsum(is_group_start)
        is_split = np.zeros(group_ids[-1] + 1, bool)
        is_split[group_ids[splits]] = True
        members = np.flatnonzero(is_split[group_ids])
        sorted_members = members[_order_by_digit(group_ids[members], digits[members])]
        starts[members] = starts[sorted_members]
        is_group_start[members] |= mark_group_starts(digits[sorted_members])
        starts, is_group_start = _drop_singletons(starts, is_group_start)
    return starts, is_group_start


def _order_by_digit(group_ids: np.ndarray, digits: np.ndarray) -> np.ndarray:
    keys = np.empty(len(group_ids), [("group", ">u4"), ("digit", digits.dtype)])
    keys["group"], keys["digit"] = group_ids, digits
    return np.argsort(keys.view(f"S{keys.itemsize}"), kind="stable")


def _drop_singletons(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~is_group_start
    is_tied[:-1] |= ~is_group_start[1:]
    return starts[is_tied], is_group_start[is_tied]


def resolve_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    runs: Runs,
    group_ids: np.ndarray,
    depth: int,
    width: int,
) -> tuple[Runs, Runs]:
    """Find duplicate windows in each group of ``runs``. Runs must be in position order; ``offsets`` delimits the texts.

    Returns the windows that are duplicated within their group, merged into maximal runs, and the deduplicated windows
    of each group, in runs split into anchor offset bins of size ``width``.
    """
    starts = concat_ranges(runs.firsts, runs.counts)
    anchors = np.repeat(runs.anchors, runs.counts)
    leading_digits = (
        np.repeat(group_ids, runs.counts) * compute_anchor_range(depth)
        + anchors
        - starts
    )
    duplicate_starts, is_group_start = group_equal_suffixes(
        data, starts, leading_digits, depth
    )
    is_distinct = np.ones(len(data), bool)
    is_distinct[duplicate_starts] = is_group_start
    repeated = np.sort(duplicate_starts)
    distinct = starts[is_distinct[starts]]
    anchors = anchors[is_distinct[starts]]
    return (
        _merge_into_runs(
            repeated, repeated, np.searchsorted(offsets, repeated, "right")
        ),
        _merge_into_runs(distinct, anchors, anchors, (anchors - distinct) // width),
    )


def _merge_into_runs(
    starts: np.ndarray, anchors: np.ndarray, *group_keys: np.ndarray
) -> Runs:
    """Merge consecutive windows with equal ``group_keys`` into runs."""
    run_offsets = np.flatnonzero(
        mark_group_starts(starts - np.arange(len(starts)), *group_keys)
    )
    return Runs(
        starts[run_offsets],
        np.diff(run_offsets, append=len(starts)),
        anchors[run_offsets],
    )
