"""Test mixing targets against a reference implementation, and sampling thresholds against a full sort by hash."""

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from lapledger.llm import mixing
from lapledger.llm.mixing import Mixture, assign_cyclic_weights
from tests.llm.corpus import (
    to_multiset,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def reference_targets(sizes):
    """Return per-source targets for cyclic weights 5, 2, 1, capping at 3x source size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    counts = {"a": 4, "b": 900, "c": 60, "d": 55, "É": 30, "Z": 200, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        make_document(n, generate_text(n, 1 + n % 37), source=source)
        for n, source in enumerate(sources)
    ]


def test_sampling_threshold_minimizes_target_error_per_source(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "_DIGIT_BITS", 4)
    rows = [*rows, make_document(-1, None, source="empty")]
    docs = create_documents_df(spark, rows)
    report = {
        row.doc_id: row
        for row in Mixture(docs, assign_cyclic_weights(docs, (5, 2, 1)))
        .report()
        .collect()
    }
    sizes = Counter()
    hash_ordered_rows = defaultdict(list)
    for row in docs.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    ).collect():
        assert report[row.doc_id].size == len(split_words(row.text))
        sizes[row.source] += report[row.doc_id].size
        hash_ordered_rows[row.source].append(report[row.doc_id])

    for source, target in reference_targets(sizes).items():
        source_rows = hash_ordered_rows[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        min_error = min(
            abs(total - target)
            for total in accumulate((row.size for row in source_rows * 3), initial=0)
        )
        assert abs(sum(row.taken for row in source_rows) - target) == pytest.approx(
            min_error
        )


def test_smaller_budget_samples_subset_regardless_of_partitioning(spark, rows):
    docs = create_documents_df(spark, rows)
    weight_rows = [("b", 1.0), (None, 1.0), ("c", None), ("absent", 9.0)]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    small, large = (
        to_multiset(Mixture(docs.repartition(n), weights, n / 10).documents())
        for n in (2, 5)
    )
    assert small and small < large
    assert {row[3] for row in large} == {"b", None}


def test_mixed_corpus_matches_reported_copy_counts_with_edge_cases(spark, rows):
    docs = create_documents_df(spark, rows[::9] + make_edge_case_documents())
    mixture = Mixture(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    report = mixture.report().collect()
    assert len(report) == docs.count()
    assert to_multiset(mixture.documents().select("doc_id")) == to_multiset(
        [row.doc_id] for row in report for _ in range(row.copies)
    )
