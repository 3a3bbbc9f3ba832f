"""Test substring deduplication by suffix radix sort against brute-force window counting."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.kernels import radix
from lapledger.llm.kernels.arrays import concat_ranges
from lapledger.llm.repeated_windows import remove_duplicate_substrings
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_remove_repeats(rows, length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield row[0], tuple(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


def removed(spark, rows, *args):
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), *args
    ).collect()
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result
    )


def test_removes_only_duplicate_passages_and_periodic_text(spark):
    passage = generate_text("passage", 120)
    original = generate_text("original", 400)
    at_min_length, below_min_length = (
        random.Random(n).randbytes(200).hex()[:n] for n in (400, 399)
    )
    texts = [
        original,
        replace_random_words(original, "near copy", 3),
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
            for n in range(1, 4)
        ),
        f"<{at_min_length}> <{below_min_length}>",
        f"[{at_min_length}] [{below_min_length}]",
        generate_text("twice", 80) + " - " + generate_text("twice", 80),
        "a" * 400,
        "b" * 401,
        "start " + "la " * 900 + "end",
        passage[:300],
        passage[300:600],
    ]
    rows = make_documents(texts) + make_edge_case_documents()
    assert removed(spark, rows) == to_multiset(reference_remove_repeats(rows, 400))


def test_splitting_skewed_buckets_preserves_result(spark):
    passage = generate_text("passage", 25)
    original = generate_text("original", 60)
    texts = [replace_random_words(original, n, 2) for n in range(40)] + [
        f"{generate_text(n, 9)} {passage} {generate_text(~n, 9)}" for n in range(40)
    ]
    rows = make_documents(texts + [original] * 30)
    assert removed(spark, rows, 100, 4) == to_multiset(
        reference_remove_repeats(rows, 100)
    )


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_on_binary_alphabet_match_reference(spark, length):
    rng = random.Random(length)
    rows = make_documents(
        ["".join(rng.choices("a\x00", k=rng.randrange(90))) for _ in range(40)] + ["z"]
    )
    assert removed(spark, rows, length) == to_multiset(
        reference_remove_repeats(rows, length)
    )


@settings(deadline=None)
@given(
    st.text("ab\x00", min_size=1, max_size=30), st.integers(1, 12), st.integers(1, 100)
)
def test_equal_suffixes_are_sorted_and_grouped(pattern, n_repeats, depth):
    data = (pattern * n_repeats + pattern[::-1] * n_repeats).encode()
    starts = np.arange(max(len(data) - depth + 1, 0))
    duplicate_starts, is_group_start = radix.group_equal_suffixes(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
    )

    def get_window(start):
        return data[start : start + depth]

    groups = (
        list(group) for _, group in groupby(sorted(starts, key=get_window), get_window)
    )
    assert [
        list(group)
        for group in np.split(duplicate_starts, np.flatnonzero(is_group_start))[1:]
    ] == [g for g in groups if len(g) > 1]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=80), min_size=1, max_size=5), st.integers(1, 40))
def test_anchored_runs_cover_each_window_once_within_text_boundaries(texts, depth):
    texts.append(b"." * depth)
    offsets = np.cumsum([0, *map(len, texts)])
    runs = radix.find_anchored_runs(
        np.frombuffer(b"".join(texts), np.uint8), offsets, depth
    )
    expected_starts = [
        start
        for text_start, text_end in zip(offsets, offsets[1:])
        for start in range(text_start, text_end - depth + 1)
    ]
    assert concat_ranges(runs.firsts, runs.counts).tolist() == expected_starts
