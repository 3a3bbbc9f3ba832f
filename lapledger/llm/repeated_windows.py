"""Exact substring deduplication across a corpus, using a depth-limited radix sort of all suffixes.

Suffixes are sorted most significant digit first, and only up to the minimum duplicate length, so the groups that are
still tied at the end are exactly the duplicate windows. The first passes are shuffles:

1. The leading digit is a hash of the bytes at a window's anchor (see ``kernels.radix``). On the order of a hundred
   adjacent windows share it, so the corpus is shuffled as one small row per run. Most runs are the only one in their
   bucket and are dropped without sorting their bytes.
2. The remaining runs are joined to their bytes, and each bucket is sorted to the full depth in one task.
3. Oversized buckets are sorted in slices. Each slice forwards one copy of each distinct window to another pass with a
   longer digit, until the digit covers the whole window.

Hashes only determine which windows are compared. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    pmod,
    struct,
    xxhash64,
)

from lapledger.llm.kernels import radix
from lapledger.llm.kernels.arrays import (
    mark_group_starts,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    rebatch_by_size,
    rebatch_by_key,
)
from lapledger.llm.kernels.radix import Runs
from lapledger.llm.rows import (
    attach,
    row_key,
    salted_lookup,
    store,
    text,
    cap_hot_key_duplicates,
    with_struct_fields,
)
from lapledger.operators.joins import union_all

# Rows with a null bucket are confirmed duplicate windows. Rows with a bucket are runs that still need sorting.
_RUN_SCHEMA = "row_key binary, start bigint, n_windows bigint, lead bigint, bucket bigint, bytes binary"
_SORT_INPUT_SCHEMA = "row_key binary, start bigint, lead bigint, slice bigint, is_sliced boolean, bytes binary"
_REMOVAL_RESULT_SCHEMA = (
    "struct<kept_bytes: binary, removed: array<struct<start: bigint, end: bigint>>>"
)

_BLOCK_BYTES = 1 << 18
_WIDTH_REDUCTION_FACTOR = 8


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, max_runs_per_sort: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Duplicates may occur within one text and may overlap, but never span two texts.
    All occurrences are removed. Adds ``removed``, the maximal removed spans (``start`` and exclusive ``end``, in
    bytes), and ``kept_bytes``, the remaining content, which is binary because a removal may split a character.

    Nothing is removed from null, empty or short texts. Duplicate rows match each other, so long ones are emptied.
    ``max_runs_per_sort`` bounds task memory and does not affect the result.
    Texts are never truncated, empty input gives empty output, and added columns overwrite any with the same name.
    """
    if min_bytes < 1 or max_runs_per_sort < 2:
        raise ValueError(
            "min_bytes must be at least 1 and max_runs_per_sort at least 2."
        )
    spans = _find_repeated_windows(
        docs.select(row_key(), text()), min_bytes, max_runs_per_sort
    )
    span = struct(
        "start", (col("start") + col("n_windows") + min_bytes - 1).alias("end")
    )
    docs_with_spans = attach(
        docs, spans.groupBy("row_key").agg(collect_set(span).alias("removed"))
    )
    return with_struct_fields(
        docs_with_spans, arrow_udf(_cut, _REMOVAL_RESULT_SCHEMA)(text(), "removed")
    )


def _find_repeated_windows(texts: DataFrame, depth: int, max_runs: int) -> DataFrame:
    pass_results = [
        store(texts.mapInArrow(partial(_extract_runs, depth=depth), _RUN_SCHEMA))
    ]
    candidate_runs = (
        _assign_slices(pass_results[0], max_runs)
        .groupBy("row_key")
        .agg(
            collect_set(
                struct("start", "n_windows", "lead", "slice", "is_sliced")
            ).alias("runs")
        )
    )
    # Counting runs at offset 0 gives the number of copies of each row. Two copies are enough to find all duplicates.
    row_counts = (
        pass_results[0]
        .filter("start = 0")
        .groupBy("row_key")
        .agg(count("*").alias("n_rows"))
    )
    texts = cap_hot_key_duplicates(texts, "row_key", row_counts, n_kept=2)
    runs = texts.join(candidate_runs, "row_key").mapInArrow(
        partial(_fetch_bytes, depth=depth), _SORT_INPUT_SCHEMA
    )
    width = radix.compute_anchor_range(depth)
    while True:
        width = max(width // _WIDTH_REDUCTION_FACTOR, 1)
        sorted_runs = runs.repartition("slice").sortWithinPartitions("slice")
        pass_results.append(
            store(
                sorted_runs.mapInArrow(
                    partial(_sort_slices, depth=depth, width=width), _RUN_SCHEMA
                )
            )
        )
        if pass_results[-1].filter("bucket IS NOT NULL").isEmpty():
            return union_all(*pass_results).filter("bucket IS NULL")
        runs = _assign_slices(pass_results[-1], max_runs).drop("n_windows")


def _assign_slices(pass_result: DataFrame, max_runs: int) -> DataFrame:
    """Drop single-run buckets and assign each remaining run to a ``slice`` of its bucket for sorting."""
    runs = pass_result.filter("bucket IS NOT NULL")
    bucket_sizes = store(
        runs.groupBy("bucket").agg(count("*").alias("n_runs")).filter("n_runs > 1")
    )
    run_hash = xxhash64("row_key", "start")
    return (
        salted_lookup(runs, bucket_sizes, ["bucket"], "n_runs", run_hash)
        .withColumn(
            "slice", xxhash64("bucket", pmod(run_hash, ceil(col("n_runs") / max_runs)))
        )
        .withColumn("is_sliced", col("n_runs") > max_runs)
        .drop("bucket", "n_runs")
    )


def _extract_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of each text. Nearby duplicates within a text are resolved locally to avoid shuffling them."""
    anchor_range = radix.compute_anchor_range(depth)
    for batch in rebatch_by_size(batches, "text", 16 * _BLOCK_BYTES):
        batch_data, batch_offsets = flatten_bytes(batch["text"])
        for block_start in range(0, len(batch_data) - depth + 1, _BLOCK_BYTES):
            data = batch_data[block_start : block_start + _BLOCK_BYTES + depth - 1]
            offsets = batch_offsets - block_start
            runs = radix.find_anchored_runs(data, offsets, depth)
            buckets = radix.compute_buckets(data, runs, depth, anchor_range)
            per_text_buckets = buckets + np.searchsorted(offsets, runs.firsts, "right")
            _, groups, group_sizes = np.unique(
                per_text_buckets, return_inverse=True, return_counts=True
            )
            collides = group_sizes[groups] > 1
            repeated, distinct = radix.resolve_repeats(
                data,
                offsets,
                runs.pick(collides),
                groups[collides],
                depth,
                anchor_range,
            )
            buckets = np.concatenate(
                [
                    buckets[~collides],
                    radix.compute_buckets(data, distinct, depth, anchor_range),
                ]
            )
            to_batch = partial(
                _runs_to_record_batch,
                batch["row_key"],
                offsets,
                np.zeros(len(batch), np.int64),
            )
            yield pa.concat_batches(
                [
                    to_batch(repeated),
                    to_batch(runs.pick(~collides).plus(distinct), buckets),
                ]
            )


def _fetch_bytes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        runs, row_indices = (
            batch["runs"].flatten(),
            batch["runs"].value_parent_indices().to_numpy(),
        )
        starts = offsets[row_indices] + runs.field("start").to_numpy()
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_indices),
                **{
                    name: runs.field(name)
                    for name in ("start", "lead", "slice", "is_sliced")
                },
                "bytes": _extract_run_bytes(
                    data, starts, runs.field("n_windows").to_numpy(), depth
                ),
            }
        )


def _sort_slices(
    batches: Iterator[pa.RecordBatch], depth: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's duplicate windows, plus its runs for the next pass if its bucket has multiple slices."""
    for batch in rebatch_by_key(
        rebatch_by_size(batches, "bytes", _BLOCK_BYTES), "slice"
    ):
        data, offsets = flatten_bytes(batch["bytes"])
        runs = Runs(
            offsets[:-1],
            np.diff(offsets) - depth + 1,
            offsets[:-1] + batch["lead"].to_numpy(),
        )
        slice_ids = np.cumsum(mark_group_starts(batch["slice"].to_numpy()))
        # Identical runs would tie on every window in every pass, so sort only one representative.
        run_keys = (
            slice_ids * len(batch)
            + batch["bytes"].dictionary_encode().indices.to_numpy()
        )
        _, first_idx, inverse, counts = np.unique(
            run_keys, return_index=True, return_inverse=True, return_counts=True
        )
        first_idx.sort()
        repeated, distinct = radix.resolve_repeats(
            data, offsets, runs.pick(first_idx), slice_ids[first_idx], depth, width
        )
        repeated = repeated.plus(runs.pick(counts[inverse] > 1))
        is_sliced = batch["is_sliced"].to_numpy(zero_copy_only=False)
        next_runs = distinct.pick(
            is_sliced[np.searchsorted(offsets, distinct.firsts, "right") - 1]
        )
        to_batch = partial(
            _runs_to_record_batch, batch["row_key"], offsets, batch["start"].to_numpy()
        )
        contents = _extract_run_bytes(data, next_runs.firsts, next_runs.counts, depth)
        buckets = radix.compute_buckets(data, next_runs, depth, width)
        yield pa.concat_batches(
            [to_batch(repeated), to_batch(next_runs, buckets, contents)]
        )


def _extract_run_bytes(
    data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, depth: int
) -> pa.Array:
    view = data.data
    ends = starts + n_windows + depth - 1
    return pa.array(
        [bytes(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _runs_to_record_batch(
    row_keys: pa.Array,
    offsets: np.ndarray,
    origins: np.ndarray,
    runs: Runs,
    buckets: np.ndarray | None = None,
    contents: pa.Array | None = None,
) -> pa.RecordBatch:
    """Convert runs to a record batch. The buffer segment at ``offsets[i]`` starts at ``origins[i]`` in its text."""
    segment_indices = np.searchsorted(offsets, runs.firsts, "right") - 1
    nulls = pa.nulls(len(segment_indices), pa.int64())
    return pa.record_batch(
        {
            "row_key": row_keys.take(segment_indices),
            "start": runs.firsts - offsets[segment_indices] + origins[segment_indices],
            "n_windows": runs.counts,
            "lead": nulls if buckets is None else runs.anchors - runs.firsts,
            "bucket": nulls if buckets is None else buckets,
            "bytes": (
                pa.nulls(len(segment_indices), pa.binary())
                if contents is None
                else contents
            ),
        }
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    data, offsets = flatten_bytes(texts)
    flat_spans = spans.flatten()
    rows = spans.value_parent_indices().to_numpy()
    # Leave a one-byte gap between texts so that spans from adjacent texts are never merged.
    origins = (offsets[:-1] + np.arange(len(texts)))[rows]
    starts, ends = (
        np.sort(flat_spans.field(name).to_numpy() + origins)
        for name in ("start", "end")
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = (starts - origins)[is_boundary[:-1]]
    ends = (ends - origins)[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]

    bounds = np.concatenate(
        [
            [0],
            np.column_stack([starts, ends]).ravel() + np.repeat(offsets[rows], 2),
            [len(data)],
        ]
    )
    kept_bytes = b"".join(
        data.data[start:end] for start, end in bounds.reshape(-1, 2).tolist()
    )
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    removed = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(ends)], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            to_list_array(span_offsets, removed),
        ],
        ["kept_bytes", "removed"],
    )
