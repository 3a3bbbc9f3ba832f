"""Test the query entry points and the end-to-end pipeline on the sample corpus."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lapledger.llm import queries, rows
from lapledger.sql_checks import build_check_sql
from tests.llm.corpus import to_multiset, split_words
from tests.llm.test_jaccard import reference_components
from tests.llm.test_likelihood import assert_same_scores, reference_base_scores
from tests.llm.test_mixing import reference_targets
from tests.llm.test_quality import COUNT_COLUMNS, reference_counts
from tests.llm.test_repeated_windows import reference_remove_repeats
from tests.llm.test_secret_scan import reference_known_secrets
from tests.llm.test_url_templates import reference_rule_match


def read(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def format_schema(df):
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


@pytest.fixture(scope="module")
def documents(sample_dir):
    return read(sample_dir, "documents")


@pytest.fixture
def without_python(monkeypatch):
    """Assert that no materialized DataFrame needs a Python worker, and return the check for use on other DataFrames."""

    def assert_no_python_worker(df):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            df._jdf.queryExecution().sparkPlan().toString(),
        )
        return df

    materialize = rows.materialize
    monkeypatch.setattr(
        rows, "materialize", lambda df: materialize(assert_no_python_worker(df))
    )
    return assert_no_python_worker


def test_url_verdicts(spark, sample_dir, without_python):
    result = without_python(queries.url_verdicts(spark, sample_dir))
    assert format_schema(result).startswith(
        "page_id bigint, host string, path string, rule string, verdict string"
    )
    verdicts = result.collect()
    assert to_multiset(row[:4] for row in verdicts) == to_multiset(
        (page[0], *reference_rule_match(page[1])) for page in read(sample_dir, "pages")
    )
    for row in verdicts:
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if row.purity >= 0.7 else "allow"
        )


def test_lattice_scores(spark, sample_dir, documents):
    result = queries.lattice_scores(spark, sample_dir)
    count_fields = "n_tokens bigint, n_known bigint, train_tokens bigint"
    assert (
        format_schema(result)
        == f"doc_id bigint, held_out boolean, {count_fields}, base_score double, score double"
    )
    assert_same_scores(
        result.collect(),
        reference_base_scores(
            documents, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
        ),
    )


def test_benchmark_leaks(spark, sample_dir, documents):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    item_ngrams = {
        item_id: extract_ngrams(text) for item_id, text in read(sample_dir, "benchmark")
    }
    doc_ngrams = {row[0]: extract_ngrams(row[1]) for row in documents}
    exact_matches = {
        (doc_id, item_id)
        for doc_id in doc_ngrams
        for item_id in item_ngrams
        if doc_ngrams[doc_id] & item_ngrams[item_id]
    }
    detected = set(
        to_multiset(
            queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
        )
    )
    assert (
        exact_matches
        and exact_matches <= detected
        and len(detected) <= 1.5 * len(exact_matches)
    )


def test_repeated_spans(spark, sample_dir, documents):
    result = queries.repeated_spans(spark, sample_dir)
    assert (
        format_schema(result)
        == "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    sizes = [len(row[1].encode()) for row in documents]
    assert to_multiset(result) == to_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(
            sizes, reference_remove_repeats(documents, 400)
        )
    )


def test_boilerplate_removal(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(build_check_sql("boilerplate_removal")).fetchall()
    assert any(n_removed for _, n_removed, _ in expected)
    assert to_multiset(queries.boilerplate_removal(spark, sample_dir)) == to_multiset(
        expected
    )


def test_quality_verdicts(spark, sample_dir, documents):
    result = queries.quality_verdicts(spark, sample_dir)
    assert format_schema(result).startswith(
        " bigint, ".join(COUNT_COLUMNS) + " boolean, kept boolean"
    )
    verdicts = {row.doc_id: row for row in result.collect()}
    assert to_multiset(row[:7] for row in verdicts.values()) == to_multiset(
        reference_counts(*row[:2]) for row in documents
    )
    labelled = [
        (verdicts[doc_id], quality) for doc_id, quality, _ in read(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for row, quality in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_source_mix(spark, sample_dir, documents):
    result = queries.source_mix(spark, sample_dir)
    assert format_schema(result).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    report = {row.doc_id: row for row in result.collect()}
    sizes = Counter()
    for row in documents:
        sizes[row[3]] += len(split_words(row[1]))
    for source, target in reference_targets(sizes).items():
        source_rows = [report[row[0]] for row in documents if row[3] == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_license_findings(spark, sample_dir, documents, without_python):
    markers = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
        "proprietary": "All rights",
    }
    expected = [
        (
            row[0],
            ",".join(family for family, marker in markers.items() if marker in row[1]),
        )
        for row in documents
    ]
    assert any(families for _, families in expected)
    result = without_python(queries.license_findings(spark, sample_dir))
    assert to_multiset(result.select("doc_id", "licenses")) == to_multiset(expected)


def test_jaccard_components(spark, sample_dir, documents):
    result = queries.jaccard_components(spark, sample_dir)
    assert (
        format_schema(result) == "doc_id bigint, n_shingles bigint, component_id bigint"
    )
    assert to_multiset(result) == to_multiset(reference_components(documents, 3, 0.9))


def test_secret_findings(spark, sample_dir, documents, without_python):
    def build_expected_row(doc_id, text):
        secrets = reference_known_secrets(text)
        kind_counts = Counter(secret[0] for secret in secrets)
        serialized_spans = ",".join("%s:%d:%d" % secret for secret in secrets)
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result = without_python(queries.secret_findings(spark, sample_dir))
    count_fields = "n_assign bigint, n_access bigint, n_hex bigint"
    assert (
        format_schema(result)
        == f"doc_id bigint, {count_fields}, base_sha256 string, spans string"
    )
    assert to_multiset(result.drop("spans")) == to_multiset(
        build_expected_row(*row[:2]) for row in documents
    )


def test_pipeline_applies_all_stages(spark, sample_dir, documents):
    output_rows = corpus_pipeline.run(spark, sample_dir).collect()
    first_epoch_rows = [row for row in output_rows if row.epoch == 0]
    ids = {row.doc_id for row in first_epoch_rows}
    assert len(documents) / 2 < len(ids) == len(first_epoch_rows) < len(output_rows)
    assert all(row.n_chars == len(row.text) for row in first_epoch_rows)
    assert not any(reference_counts(*row[:2])[-1] for row in documents if row[0] in ids)
    sources_per_line = Counter(
        line
        for line, _ in {
            (line, row.source)
            for row in first_epoch_rows
            for line in row.text.split("\n")
            if line
        }
    )
    assert max(sources_per_line.values()) < 8
    assert all(
        doc_id == component
        for doc_id, _, component in reference_components(first_epoch_rows, 5, 0.8)
    )
    assert not any(
        item in row.text
        for _, item in read(sample_dir, "benchmark")
        for row in first_epoch_rows
    )
