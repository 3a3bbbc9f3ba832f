"""Builds a training mix from raw documents: filter, clean, deduplicate, decontaminate, and mix.

Every stage takes a session, the previous stage's output, and the input table directory. All stages but the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame, never truncates
text, and treats a null id, language or source as a regular value.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lapledger.llm.boilerplate import remove_boilerplate
from lapledger.llm.decontamination import decontaminate
from lapledger.llm.jaccard import drop_near_duplicates
from lapledger.llm.mixing import Mixture, assign_cyclic_weights
from lapledger.llm.quality import filter_by_quality
from lapledger.llm.queries import SOURCE_WEIGHT_CYCLE
from lapledger.llm.rows import WORD_PATTERN, materialize_step, make_unique_column_name
from lapledger.llm.tables import read_corpus_table
from lapledger.session import build_session

# Shared by boilerplate removal and deduplication: the former must exempt only near-duplicates that the latter matches.
NEAR_DUPLICATE_PARAMS = {"shingle_words": 5, "threshold": 0.8}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, such as null or empty texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and update ``n_chars`` where the text changed.

    Duplicates of a syndicated article keep its lines, so that deduplication can retain one copy. Those lines are
    removed from all other documents. A document left without words is dropped. Null and blank texts are kept unchanged.
    """
    removed_count_col = make_unique_column_name(docs, "n_removed")
    is_changed = col(removed_count_col) > 0
    return (
        remove_boilerplate(
            docs, count_as=removed_count_col, spare_copies=True, **NEAR_DUPLICATE_PARAMS
        )
        .filter(~is_changed | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .drop(removed_count_col)
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near-duplicates. Identical rows collapse to one."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null and empty texts never match."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, and add each copy's ``epoch``.

    A null source sorts last. A text without words is sampled like any other, but does not count against the budget.
    """
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
