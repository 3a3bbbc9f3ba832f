"""Remove boilerplate lines shared across many sites, such as menus, footers and cookie notices.

Lines are scored by distinct site count, because raw occurrence counts would also flag a refrain or a single site's
headings. The count for each line hash is estimated with a HyperLogLog sketch. Sketches support partial aggregation, so
even a line on a third of all pages produces just one small row per task. Exact counts are computed only for lines whose
estimate is too close to the threshold to be reliable.

Lines of a syndicated article appear on just as many sites, but they make up most of the documents that contain them.
They can therefore be preserved, so that downstream deduplication keeps one complete copy. A long footer on short pages
looks the same, so each line is preserved in only one near-duplicate cluster.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lapledger.functions.sharing import evaluate_once
from lapledger.llm.jaccard import cluster_near_duplicates
from lapledger.llm.rows import (
    WORD_PATTERN,
    attach,
    row_key,
    salted_lookup,
    store,
    materialize_step,
    text,
)

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 5

_OCCURRENCE_KEY = ["row_key", "line_no", "line_hash"]


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 8,
    site_col: str = "source",
    sketch_bits: int = 10,
    count_as: str = "n_removed_lines",
    spare_copies: bool = False,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each ``text``, and add a removed line count.

    With ``spare_copies``, a text with over half of its bytes in such lines is treated as a possible article copy. A
    line with over half of its occurrences in those texts is preserved in one cluster (see ``cluster_near_duplicates``
    for ``shingle_words`` and ``threshold``), so it remains in at most one text after near-duplicate removal. The
    cluster with the most occurrences is chosen, with ties broken by hash, and it may contain a single text. Rows with
    the same id and text count once.

    Lines are split on ``\\n``, trimmed of ASCII whitespace and compared by 64-bit hash. Blank lines are kept.
    A text with every line removed becomes empty, and a null text stays null. Nulls in ``site_col`` count as one site,
    and each site counts once regardless of duplicate rows.
    Texts are never truncated, empty input gives empty output, and added columns overwrite columns of the same name.
    """

    def find_lines_to_remove() -> DataFrame:
        lines = _explode_lines(docs, site_col)
        shared_lines = _find_shared_lines(lines, min_sites, sketch_bits)
        occurrences = salted_lookup(
            lines.drop("site"), shared_lines, ["line_hash"], "n_lines", col("row_key")
        )
        if spare_copies:
            occurrences = _exclude_article_copies(
                docs, occurrences, shingle_words, threshold
            )
        # The output column temporarily holds the line numbers, and is later overwritten with their count.
        return occurrences.groupBy("row_key").agg(
            collect_set("line_no").alias(count_as)
        )

    annotated_docs = attach(docs, materialize_step(find_lines_to_remove))
    line_numbers = col(count_as)
    n_removed = coalesce(array_size(line_numbers), lit(0)).cast("bigint")
    return annotated_docs.withColumns(
        {"text": _remove_lines(line_numbers), count_as: n_removed}
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Return ``text`` without the given lines, or unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), line_numbers
        )
        return array_join(transform(retained_indices, lambda i: all_lines[i]), "\n")

    return when(line_numbers.isNull(), col("text")).otherwise(
        evaluate_once(split("text", "\n"), join_remaining_lines)
    )


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return ``line_no``, ``line_hash`` and ``n_bytes`` per non-blank line, with its document's key, site and size."""
    site_hash = xxhash64(col(site_col).cast("string")).alias("site")
    keyed_docs = docs.select(
        row_key(), site_hash, octet_length(text()).alias("text_bytes"), text()
    )
    line_hash = xxhash64(btrim("line", lit(" \t\v\f\r")))
    return store(
        keyed_docs.select(
            "row_key",
            "site",
            "text_bytes",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .withColumns({"line_hash": line_hash, "n_bytes": octet_length("line")})
        .drop("line")
    )


def _find_shared_lines(lines: DataFrame, min_sites: int, sketch_bits: int) -> DataFrame:
    """Return the ``line_hash`` and occurrence count (``n_lines``) of lines found on at least ``min_sites`` sites."""
    margin = max(_STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits) * min_sites, 1)
    estimates = store(
        lines.groupBy("line_hash")
        .agg(
            hll_sketch_agg("site", sketch_bits).alias("sites"),
            count("*").alias("n_lines"),
        )
        .select("line_hash", "n_lines", hll_sketch_estimate("sites").alias("n_sites"))
        .filter((col("n_sites") >= min_sites - margin) & (col("n_lines") >= min_sites))
    )
    is_above_margin = col("n_sites") > min_sites + margin
    borderline_lines = estimates.filter(~is_above_margin).drop("n_sites")
    verified_lines = (
        salted_lookup(lines, borderline_lines, ["line_hash"], "n_lines", col("row_key"))
        .groupBy("line_hash", "n_lines")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return store(
        estimates.filter(is_above_margin).unionByName(verified_lines).drop("n_sites")
    )


def _exclude_article_copies(
    docs: DataFrame, occurrences: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the shared-line ``occurrences`` to remove, excluding those preserved as part of an article copy."""
    is_copy = 2 * F.sum("n_bytes").over(Window.partitionBy("row_key")) > col(
        "text_bytes"
    )
    copy_flags = store(
        occurrences.distinct().select(
            "row_key", "line_no", "line_hash", is_copy.alias("in_copy")
        )
    )
    article_lines = store(
        copy_flags.groupBy("line_hash")
        .agg(count("*").alias("n_lines"), count_if("in_copy").alias("n_in_copies"))
        .filter("2 * n_in_copies > n_lines")
    )
    joined = salted_lookup(
        copy_flags, article_lines, ["line_hash"], "n_lines", col("row_key"), "left"
    )
    is_article = col("in_copy") & isnotnull("n_in_copies")
    removed = joined.filter(~is_article).select(_OCCURRENCE_KEY)
    pending = store(joined.filter(is_article).select(_OCCURRENCE_KEY))
    while not pending.isEmpty():
        clusters = cluster_near_duplicates(
            _build_remaining_texts(docs, pending, removed), shingle_words, threshold
        )
        flagged = _flag_dominant_component(
            store(pending.join(clusters.select("row_key", "component_id"), "row_key"))
        )
        removed = removed.union(flagged.filter("NOT stays").select(_OCCURRENCE_KEY))
        # Removing lines may disconnect a cluster, so recluster its texts.
        changed_clusters = store(
            flagged.groupBy("component_id")
            .agg(
                count("*").alias("n_lines"),
                expr("any(NOT stays) AND min(row_key) < max(row_key)").alias("loose"),
            )
            .filter("loose")
        )
        to_recheck = salted_lookup(
            flagged.filter("stays"),
            changed_clusters,
            ["component_id"],
            "n_lines",
            col("row_key"),
        )
        pending = to_recheck.select(_OCCURRENCE_KEY)
    return removed


def _build_remaining_texts(
    docs: DataFrame, pending: DataFrame, removed: DataFrame
) -> DataFrame:
    """For each ``row_key`` with ``pending`` lines, return its ``text`` minus ``removed`` lines, and a surrogate id."""
    removals = pending.select("row_key").distinct().join(removed, "row_key", "left")
    texts = attach(
        docs.select("doc_id", "text"),
        removals.groupBy("row_key").agg(collect_set("line_no").alias("lost")),
    )
    cleaned_texts = texts.select(
        row_key(), _remove_lines(col("lost")).alias("text")
    ).dropDuplicates(["row_key"])
    return store(cleaned_texts.withColumn("doc_id", xxhash64("row_key")))


def _flag_dominant_component(occurrences: DataFrame) -> DataFrame:
    """Add a ``stays`` flag that is true in the ``component_id`` with the most occurrences of each line."""
    dominant_components = store(
        occurrences.groupBy("line_hash", "component_id")
        .agg(count("*").alias("n_lines"))
        .groupBy("line_hash")
        .agg(
            F.max(struct("n_lines", "component_id")).alias("keeper"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    joined = salted_lookup(
        occurrences, dominant_components, ["line_hash"], "n_lines", col("row_key")
    )
    return store(
        joined.select(
            *occurrences.columns,
            expr("component_id = keeper.component_id").alias("stays")
        )
    )
