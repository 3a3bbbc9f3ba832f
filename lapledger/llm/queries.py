"""Entry points that run each operator on a full table with its production parameters and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from lapledger.llm.boilerplate import remove_boilerplate
from lapledger.llm.decontamination import find_contamination
from lapledger.llm.jaccard import cluster_near_duplicates
from lapledger.llm.licenses import scan_licenses, fit_default_classifier
from lapledger.llm.likelihood import score_documents
from lapledger.llm.mixing import Mixture, assign_cyclic_weights
from lapledger.llm.quality import evaluate_quality
from lapledger.llm.repeated_windows import remove_duplicate_substrings
from lapledger.llm.rows import text
from lapledger.llm.secret_scan import KNOWN_KINDS, find_secrets
from lapledger.llm.tables import read_corpus_table
from lapledger.llm.url_templates import classify_urls, is_low_quality_page
from lapledger.llm.vocabulary import read_vocabulary

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template's low-quality rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(pages, is_low_quality_page(col("html")), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, holding out 1/7 of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_vocabulary(vocabulary_file),
        held_out,
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a hash of the remainder."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    )
    n_removed = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        octet_length(text()).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and return each document's cleaned text and removed line count."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is within the cutoffs for its language and source."""
    report = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return report.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per occurrence of a benchmark item, with its alignment. Uncontaminated documents are omitted."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select("doc_id", inline("leaks"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).report()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and its total and unconfirmed notice counts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_default_classifier(docs)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("notices").cast("bigint").alias("n_notices"),
        size(F.filter("notices", lambda notice: ~notice.confirmed))
        .cast("bigint")
        .alias("n_unconfirmed"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets found in each document: counts and a hash for the known kinds, and spans for all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
