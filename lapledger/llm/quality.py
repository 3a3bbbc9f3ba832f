"""Quality filters with cutoffs derived from the corpus, separately for each language and source.

German words are longer than English ones, and forums contain more symbols than newspapers, so fixed cutoffs either
accept low-quality text or reject good text. Instead, each ratio is summarised by a quantile sketch per language and
source. Sketches are mergeable, so each task aggregates its own rows and a very large source causes no skew. A document
is rejected if a ratio falls far outside its group's quartiles, which are robust to up to 25% outliers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from lapledger.llm.kernels.arrays import rebatch_by_size
from lapledger.llm.kernels.text_measures import TEXT_METRICS, compute_text_metrics
from lapledger.llm.quantile_sketch import QuantileSketch
from lapledger.llm.rows import attach, row_key, salted_lookup, store, text


class RatioRule(NamedTuple):
    """A rule on the ratio of two counts. ``least_spread`` is the default spread for groups with no variation."""

    name: str
    count: str
    per: str
    least_spread: float
    limits_low: bool = False
    limits_high: bool = True

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return try_divide(self.count, self.per)


RATIO_RULES = (
    RatioRule("word_length", "word_chars", "n_words", 0.6, limits_low=True),
    RatioRule("symbols", "n_symbols", "n_words", 0.03),
    RatioRule(
        "letters", "n_letters", "word_chars", 0.08, limits_low=True, limits_high=False
    ),
    RatioRule("capitals", "n_capitals", "n_letters", 0.05),
    RatioRule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    RatioRule("echoed_words", "n_echo_words", "n_words", 0.05),
)

_POOL_RATIO_KEY = ["pool", "ratio"]


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the document quality checks.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are in 8-grams repeated within it. The remaining documents determine the cutoffs, which lie ``tolerance``
    times the spread beyond the quartiles. A group with fewer than ``min_group_docs`` such documents falls back to the
    cutoffs of its language, then to those of the whole corpus.

    The spread is the interquartile range (IQR). An IQR below a ratio's ``least_spread`` is a poor estimate of the
    tails, so it is widened towards that value, but no further than the group's p5-p95 range (excluding extreme
    outliers), or its p1-p99 range if the IQR is zero. ``least_spread`` applies unconditionally only when p5 equals p95.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    tolerance: float = 5.0
    min_group_docs: int = 50
    sketch: QuantileSketch = QuantileSketch()
    ratios: tuple[RatioRule, ...] = RATIO_RULES


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``lang``, ``source``, text metrics and check results.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters in ``#*$%&|<>``), ``n_letters``, ``n_capitals``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier non-blank line), ``n_repeat_words`` and ``n_echo_words`` (words equal to
    the previous word). ``base_failed`` flags documents that fail the base checks, ``outliers`` lists the ratios outside
    their cutoffs, and ``kept`` is true when the base checks pass and there are no outliers.

    Null or empty text has no words and fails. A null language or source is a valid grouping value. A ratio equal to its
    cutoff passes. Duplicate rows are each counted and get the same result.
    Text is never truncated, empty input gives empty output, and other columns are ignored.
    """
    return _apply_quality_rules(docs, rules).drop("row_key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    rejected_keys = (
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    return attach(docs, rejected_keys, "left_anti", row_key("lang", "source"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keyed_docs = docs.select(
        row_key("lang", "source"), "doc_id", "lang", "source", text()
    )
    schema = (
        keyed_docs.drop("text")
        .withColumns({name: lit(0).cast("bigint") for name in TEXT_METRICS})
        .schema
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    metrics = store(
        keyed_docs.mapInArrow(_compute_batch_metrics, schema).withColumn(
            "base_failed", base_failed
        )
    )

    def is_outlier(ratio: RatioRule) -> Column:
        cutoffs = col("cutoffs")[ratio.name]
        too_low = ratio.value() < cutoffs["low"]
        too_high = ratio.value() > cutoffs["high"]
        return too_low & ratio.limits_low | too_high & ratio.limits_high

    keyed_metrics = metrics.withColumn("group", struct("lang", "source"))
    return (
        salted_lookup(
            keyed_metrics,
            _compute_cutoffs(keyed_metrics, rules),
            ["group"],
            "n_docs",
            col("row_key"),
        )
        .withColumn(
            "outliers",
            array_compact(array(*(when(is_outlier(r), r.name) for r in rules.ratios))),
        )
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("group", "n_docs", "cutoffs")
    )


def _pool_key(level: int) -> Column:
    """Return the rollup key for a ``group``'s quartiles: level 0 is the group, 1 its language, 2 the whole corpus."""
    lang = when(lit(level < 2), col("group.lang"))
    source = when(lit(level < 1), col("group.source"))
    return struct(lit(level).alias("level"), lang.alias("lang"), source.alias("source"))


def _compute_cutoffs(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``n_docs`` and each ratio's ``low`` and ``high`` ``cutoffs`` per (language, source) ``group``."""
    ratio_map = create_map(
        *(item for ratio in rules.ratios for item in (lit(ratio.name), ratio.value()))
    )
    valid_ratios = metrics.filter("NOT base_failed").select(
        "group", explode(ratio_map).alias("ratio", "value")
    )
    group_sketches = rules.sketch.build(valid_ratios, ["group", "ratio"], "value")
    pool_sketches = rules.sketch.merge(
        group_sketches.withColumn("pool", explode(array(*map(_pool_key, range(3))))),
        _POOL_RATIO_KEY,
    )

    margin = rules.tolerance * col("spread")
    cutoffs = struct(
        (col("lower") - margin).alias("low"), (col("upper") + margin).alias("high")
    )
    pool_cutoffs = store(
        _compute_spreads(store(pool_sketches), rules)
        .withColumn("entry", struct("ratio", cutoffs))
        .groupBy("pool")
        .agg(
            map_from_entries(collect_list("entry")).alias("cutoffs"),
            F.max("n_values").alias("n"),
        )
        .filter((col("n") >= rules.min_group_docs) | (col("pool.level") == 2))
    )

    groups = metrics.groupBy("group").agg(F.count("*").alias("n_docs"))
    for level, name in enumerate(("own", "of_language")):
        level_cutoffs = pool_cutoffs.select("pool", col("cutoffs").alias(name))
        groups = groups.withColumn("pool", _pool_key(level)).join(
            level_cutoffs, "pool", "left"
        )
    corpus_cutoffs = pool_cutoffs.filter("pool.level = 2").select("cutoffs").scalar()
    return store(
        groups.select(
            "group",
            "n_docs",
            coalesce("own", "of_language", corpus_cutoffs).alias("cutoffs"),
        )
    )


def _compute_spreads(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``n_values``, the ``lower`` and ``upper`` quartiles and the ``spread`` per pool and ratio."""
    defaults = create_map(
        *(
            lit(item)
            for ratio in rules.ratios
            for item in (ratio.name, ratio.least_spread)
        )
    )
    iqr = col("upper") - col("lower")
    tail_range = when(iqr > 0, expr("high - low")).otherwise(expr("top - bottom"))
    max_spread = greatest(iqr, defaults[col("ratio")])
    quartiles = rules.sketch.quantiles(
        sketches, _POOL_RATIO_KEY, lower=0.25, upper=0.75
    )
    # Trim extreme outliers, which would inflate the tail range and mask milder outliers.
    trim_margin = rules.tolerance * max_spread
    trimmed = sketches.join(quartiles.drop("n_values"), _POOL_RATIO_KEY).filter(
        rules.sketch.value().between(
            col("lower") - trim_margin, col("upper") + trim_margin
        )
    )
    tails = rules.sketch.quantiles(
        trimmed, _POOL_RATIO_KEY, bottom=0.01, low=0.05, high=0.95, top=0.99
    ).drop("n_values")
    # If nearly all values are identical, the few others cannot be used to estimate how much valid documents vary.
    observed_spread = when(col("high") > col("low"), greatest(iqr, tail_range))
    return quartiles.join(tails, _POOL_RATIO_KEY).withColumn(
        "spread", least(observed_spread, max_spread)
    )


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", 1 << 19):
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            {**passthrough_columns, **compute_text_metrics(batch["text"])}
        )
