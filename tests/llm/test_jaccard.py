"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from lapledger.llm.kernels.shingles import (
    N_BANDS,
    Tile,
    count_extra_signatures,
    signatures,
)
from tests.llm.corpus import (
    to_multiset,
    make_document,
    replace_random_words,
    create_documents_df,
    lower,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.checks import watching_writes


def get_shingles(text, n):
    words = split_words(lower(text))
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def all_links(shingle_sets, threshold):
    min_similarity = Fraction(str(threshold))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        n_union = len(left) + len(right) - n_shared
        if (
            n_shared
            and n_shared * min_similarity.denominator
            >= min_similarity.numerator * n_union
        ):
            yield i, j, n_shared / n_union


def reference_components(rows, n, threshold):
    """Yield the document ID, shingle count and connected component ID of each row."""
    shingle_sets = [get_shingles(row[1], n) for row in rows]
    components = [{i} for i in range(len(rows))]
    for i, j, _ in all_links(shingle_sets, threshold):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    for row, shingles, component in zip(rows, shingle_sets, components):
        yield row[0], len(shingles), min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )


@pytest.fixture(scope="module")
def rows():
    """Document clusters with similarities above and below the thresholds, a long transitive chain and very short texts."""
    rng = random.Random(0)
    sizes = (66, 135, 260)
    texts = [
        replace_random_words(
            generate_text(size, size), n, rng.randint(0, 1 + size // 45)
        )
        for size in sizes
        for n in range(40)
    ]
    chain_words = generate_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        " ".join(chain_words[::-1][:length])
        for length in (11, 12, 60, 65, 66, 67, 72, 81)
    ]
    texts += ["Two words", "two\tWORDS\n", "two words two", "two", "É é", "é é"]
    rng.shuffle(texts)
    return make_documents(texts)


@pytest.mark.parametrize(
    ("n", "threshold", "block_rows"), [(3, 0.9, 256), (3, 0.9, 3), (5, 0.8, 5)]
)
def test_clusters_match_connected_components_of_similar_pairs(
    spark, rows, n, threshold, block_rows
):
    rows = rows + make_edge_case_documents() + [make_document(None, rows[0][1])]
    clusters = cluster_near_duplicates(
        create_documents_df(spark, rows), n, threshold, block_rows
    )
    assert to_multiset(
        clusters.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(reference_components(rows, n, threshold))


def test_finds_all_similar_pairs_of_distinct_texts(spark, rows):
    canonical_ids = sorted(
        {text: doc_id for doc_id, text, *_ in reversed(rows)}.values()
    )
    pairs = all_links(
        [get_shingles(rows[doc_id][1], 5) for doc_id in canonical_ids], 0.8
    )
    expected = to_multiset(
        (canonical_ids[i], canonical_ids[j], jaccard) for i, j, jaccard in pairs
    )
    assert (
        to_multiset(find_similar_pairs(create_documents_df(spark, rows), block_rows=7))
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    original = generate_text("original", 200)
    expected = [
        make_document(1, replace_random_words(original, 1, 1)),
        make_document(5, generate_text(5, 200), "de"),
        make_document(6, None),
        make_document(7, ""),
    ]
    duplicates = [
        make_document(2, original),
        make_document(None, original),
        make_document(5, generate_text(5, 200), "fr"),
        expected[0],
        expected[2],
    ]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, duplicates + expected))
    ) == to_multiset(expected)


def test_documents_sharing_half_their_text_produce_few_candidates(spark):
    docs = create_documents_df(
        spark,
        make_documents(
            f"{generate_text('passage', 200)} {generate_text(n, 200)}"
            for n in range(300)
        ),
    )
    written_tables = []
    with watching_writes(written_tables.append):
        assert (
            cluster_near_duplicates(docs, 3, 0.9)
            .filter("component_id != doc_id")
            .isEmpty()
        )
    [n_candidate_docs] = (
        table.count() for table in written_tables if "shingles" in table.columns
    )
    assert n_candidate_docs < 10


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.fractions(0, 1),
    st.sampled_from(["1", "0.9", "0.8", "0.5", "0.3"]),
    st.integers(0, 999),
)
def test_sets_at_threshold_share_enough_signatures_and_pass_bitmap_filter(
    n_shared, split_ratio, threshold, seed
):
    threshold = Fraction(threshold)
    n_different = int(n_shared / threshold) - n_shared
    hashes = np.random.default_rng(seed).integers(
        0, 1 << 64, n_shared + n_different, np.uint64
    )
    n_left_only = int(split_ratio * n_different)
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    packed_sets = np.concatenate([left, right]), np.cumsum([0, len(left), len(right)])
    all_signatures, offsets = signatures(*packed_sets, threshold)
    band = min(len(left), len(right)).bit_length()
    shared_signatures = set(all_signatures[: offsets[1]]) & set(
        all_signatures[offsets[1] :]
    )
    assert sum(
        signature % N_BANDS == band for signature in shared_signatures
    ) > count_extra_signatures(band, threshold)
    assert (
        len(list(Tile(*packed_sets, threshold).links(np.arange(2), 2, spanning=True)))
        == 1
    )


def test_bitmap_filter_prunes_unrelated_sets():
    shingles = np.sort(
        np.random.default_rng(0).integers(0, 1 << 64, (50, 300), np.uint64)
    ).ravel()
    assert not len(
        Tile(shingles, np.arange(51) * 300, Fraction(4, 5)).candidates(
            0, np.arange(1, 50)
        )
    )
