"""Mixes sources to target weights, measured in words, without sorting any documents.

Each source is repeated for as many full epochs as fit its target. The remainder is sampled by a hash of each document's
id and text (the ``lot`` column): documents that hash below the source's threshold get one extra copy. The threshold is
found by radix selection: a histogram of word counts by source and leading digit locates the bucket that exhausts the
budget, and only that bucket is refined by the next digit. Thresholds are monotonic in the budget, so the sample for a
smaller budget is always a subset of the sample for a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lapledger.llm.rows import (
    WORD_PATTERN,
    salted_lookup,
    store,
    text,
    make_unique_column_name,
)
from lapledger.operators.groups import Groups
from lapledger.operators.joins import union_all
from lapledger.operators.ordered import Ordering, sum_before, with_running_aggregates

_SAMPLING_HASH_BITS = 60
_DIGIT_BITS = 12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = store(
        sorted_sources.withColumns({"everything": lit(0), "part": spark_partition_id()})
    )
    ordering = Ordering(Groups(["everything"]), ["is_null", "source"], [col("part")])
    ranked = with_running_aggregates(
        sources.withColumn("is_null", isnull("source")),
        ordering,
        rank=sum_before(lit(1)),
    )
    return ranked.select(
        "source", lit(list(map(float, cycle)))[col("rank") % len(cycle)].alias("weight")
    )


class Mixture:
    """A sampling plan that allocates a word budget across the sources of ``docs`` in proportion to ``weights``.

    ``weights`` has one row per ``source`` with its ``weight``; sources without a weight are not sampled. The budget is
    ``budget_share`` times the total word count. Each target is capped at ``max_epochs`` times the source's size. The
    excess is redistributed to the other sources by weight, or left unused if all are capped. Documents are never split,
    so each source ends up within half a document of its target.

    Words are split on ASCII whitespace, and null text has none. A null source is treated as a source of its own. Rows
    with the same id and text hash equally and are sampled as one larger document. Results are deterministic for a given
    ``seed``. Text is never truncated, empty input gives empty output, and added columns overwrite existing columns of
    the same name.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._lot = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text()), 64 - _SAMPLING_HASH_BITS
        )
        n_words = regexp_count(text(), lit(WORD_PATTERN)).cast("bigint")
        self._sizes = store(
            docs.select(
                "doc_id", _source_key(), n_words.alias("size"), self._lot.alias("lot")
            )
        )
        targets = _compute_source_targets(
            self._sizes, weights, budget_share, max_epochs
        )
        self._plan = store(
            targets.join(
                _compute_sampling_thresholds(self._sizes, targets), "source_key", "left"
            )
        )

    def report(self) -> DataFrame:
        """Return one row of sampling statistics per document.

        The columns are ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (the number of words
        sampled) and ``copies``.
        """
        with_plan = salted_lookup(
            self._sizes, self._plan, ["source_key"], "n_docs", col("lot")
        )
        copies = _compute_copy_count(struct("epochs", "threshold"), col("lot"))
        sampled_words = (copies * col("size")).alias("taken")
        return with_plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy of a document, with its zero-based ``epoch``."""
        key_col, count_col, plan_col = (
            make_unique_column_name(self._docs, name)
            for name in ("source_key", "n_docs", "plan")
        )
        plans = self._plan.select(
            col("source_key").alias(key_col),
            col("n_docs").alias(count_col),
            struct("epochs", "threshold").alias(plan_col),
        )
        copies = _compute_copy_count(col(plan_col), self._lot)
        return (
            salted_lookup(
                self._docs.withColumn(key_col, _source_key()),
                plans,
                [key_col],
                count_col,
                self._lot,
            )
            .filter(copies > 0)
            .withColumn("epoch", explode(sequence(lit(0), copies - 1)))
            .drop(key_col, count_col, plan_col)
        )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _compute_copy_count(plan: Column, lot: Column) -> Column:
    return plan["epochs"] + when(lot < plan["threshold"], 1).otherwise(0)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, the full ``epochs`` that fit in it, and the remaining word ``budget``."""
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = store(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .join(weights, "source_key", "left")
        .withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "limit": col("source_size") * max_epochs,
            }
        )
    )
    uncapped_target = _solve_words_per_weight(sources, budget_share) * col("weight")
    return (
        sources.withColumn(
            "target", least(col("limit").cast("double"), uncapped_target)
        )
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn("budget", col("target") - col("epochs") * col("source_size"))
        .select("source_key", "n_docs", "source_size", "target", "epochs", "budget")
    )


def _solve_words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for words per unit weight, redistributing the excess of capped sources until no more reach their cap."""
    rate = 0.0
    while True:
        is_capped = col("limit") <= rate * col("weight")
        remaining_words = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, col("limit")).otherwise(0)
        )
        [(next_rate,)] = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).collect()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source with a positive ``budget``, find the hash ``threshold`` that samples the closest word count."""
    boundaries = targets.filter("budget > 0").select(
        "source_key", lit(0).alias("bucket"), "n_docs", "budget"
    )
    threshold_dfs = []
    for shift in range(_SAMPLING_HASH_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        bucketed = doc_sizes.withColumn(
            "bucket", shiftright("lot", shift + _DIGIT_BITS)
        )
        histogram = (
            salted_lookup(
                bucketed, boundaries, ["source_key", "bucket"], "n_docs", col("lot")
            )
            .groupBy("source_key", "budget", shiftright("lot", shift).alias("bucket"))
            .agg(
                *map(
                    expr,
                    [
                        "sum(size) AS size",
                        "count(*) AS n_docs",
                        "min(lot) AS lot",
                        "max(lot) AS last_lot",
                    ],
                )
            )
        )
        words_before = F.sum("size").over(
            Window.partitionBy("source_key").orderBy("bucket")
        ) - col("size")
        remaining_budgets = histogram.withColumn("budget", col("budget") - words_before)
        cutoff_buckets = store(
            remaining_budgets.filter("0 < budget AND budget <= size")
        )
        threshold = expr("lot + IF(2 * budget >= size, 1, 0) AS threshold")
        threshold_dfs.append(
            cutoff_buckets.filter("lot = last_lot").select("source_key", threshold)
        )
        boundaries = cutoff_buckets.filter("lot < last_lot").select(
            "source_key", "bucket", "n_docs", "budget"
        )
        if boundaries.isEmpty():
            break
    return union_all(*threshold_dfs)
