"""Test quality counts against a Python reference, and adaptive thresholds per language and source."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm.quality import evaluate_quality, filter_by_quality
from lapledger.llm.quantile_sketch import QuantileSketch
from tests.llm.corpus import (
    to_multiset,
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference(spark):
    repeated_phrase = generate_text("refrain", 15)
    texts = [
        generate_text(1, 19),
        generate_text(2, 20),
        f"{repeated_phrase} {generate_text(3, 70)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(3, 69)} {repeated_phrase}",
        f"{repeated_phrase} {repeated_phrase.upper()}",
        "la " * 8,
        "la " * 9,
        "a\na\n a\n\n\n \n \na\r\na",
        "a\n",
        "#*$%&|<> <é> @!",
    ]
    rows = make_documents(texts) + make_edge_case_documents()
    assert to_multiset(
        evaluate_quality(create_documents_df(spark, rows)).select(*COUNT_COLUMNS)
    ) == to_multiset(reference_counts(*row[:2]) for row in rows)


def test_thresholds_are_per_group_with_language_and_corpus_fallback(spark):
    def generate_hashtag_text(seed):
        return generate_text(seed, 60).replace(" ", " #", 25)

    rows = [make_document(n, generate_text(n, 60), "en", "news") for n in range(300)]
    rows += [
        make_document(300 + n, generate_hashtag_text(n), "xx", "forum")
        for n in range(60)
    ]
    expected_kept_by_group = {
        ("en", "news"): False,
        ("xx", "tiny"): True,
        ("en", None): False,
        (None, "forum"): False,
    }
    rows += [
        make_document(1000, generate_hashtag_text("stray"), *group)
        for group in expected_kept_by_group
    ]
    rows += [
        make_document(2000, generate_text("loud", 60).upper(), "xx", "forum"),
        make_document(2001, "too short", "en", "news"),
    ]
    rows += [
        make_document(
            2002,
            " ".join(
                word for word in generate_text("stutter", 10).split() for _ in range(5)
            ),
        )
    ]
    docs = create_documents_df(spark, rows)

    results = evaluate_quality(docs).collect()
    assert all(row.kept for row in results if row.doc_id < 1000)
    assert {
        (row.lang, row.source): row.kept for row in results if row.doc_id == 1000
    } == expected_kept_by_group
    outliers = {row.doc_id: row.outliers for row in results}
    assert (outliers[2000], outliers[2002]) == (["capitals"], ["echoed_words"])
    assert to_multiset(filter_by_quality(docs)) == to_multiset(
        [*rows[:360], make_document(1000, generate_hashtag_text("stray"), "xx", "tiny")]
    )


def test_outlier_margins_scale_with_group_spread(spark):
    # The uppercase words are synthetic test data.
    def generate_mixed_case_text(seed, n_uppercase):
        return f"{generate_text(f'loud {seed}', n_uppercase).upper()} {generate_text(seed, 100 - n_uppercase)}"

    rows = [
        make_document(n, generate_mixed_case_text(n, 5 + n % 2), source="steady")
        for n in range(90)
    ]
    rows += [
        make_document(100 + n, generate_mixed_case_text(n, 1 + n % 10), source="varied")
        for n in range(90)
    ]
    rows += [
        make_document(200 + n, generate_mixed_case_text(n, 100), source="steady")
        for n in range(10)
    ]
    rows += [
        make_document(300, generate_mixed_case_text(300, 24), source="steady"),
        make_document(301, generate_mixed_case_text(300, 24), source="varied"),
    ]
    rejected = (
        evaluate_quality(create_documents_df(spark, rows)).filter("NOT kept").collect()
    )
    assert {row.doc_id: row.outliers for row in rejected} == {
        n: ["capitals"] for n in [*range(200, 210), 300]
    }


def test_merged_sketches_approximate_overall_quantiles(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 3000)
    df = spark.createDataFrame(
        pa.table(
            {"lang": ["en"] * 3001, "source": np.arange(3001) % 7, "x": [*values, None]}
        )
    )
    sketch = QuantileSketch()
    merged = sketch.merge(sketch.build(df, ["lang", "source"], "x"), ["lang"])
    assert to_multiset(merged) == to_multiset(sketch.build(df, ["lang"], "x"))
    [(_, n_values, *quantiles)] = sketch.quantiles(
        merged, ["lang"], low=0.1, middle=0.5, top=1
    ).collect()
    assert n_values == 3000
    assert quantiles == pytest.approx(
        np.quantile(values, [0.1, 0.5, 1], method="inverted_cdf"), rel=0.01
    )
