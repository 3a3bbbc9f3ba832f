"""Licence notice detection with a trained paragraph classifier, confirmed by template matching.

A sparse multinomial logistic regression over word unigrams and bigrams predicts each paragraph's licence family. The
model has a catch-all class and its probabilities are calibrated on held-out paragraphs, so low-confidence notices are
reported as unknown. A prediction is confirmed only if the paragraph also contains most of the n-grams of one of that
family's templates.

The model is fitted on a bounded sample. The corpus is scored with built-in functions, by joining to the weights. A
prefilter skips only paragraphs that have no licensing cue and too few words of any template to be confirmed.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.functions.sharing import evaluate_once
from lapledger.llm.license_texts import (
    UNKNOWN_FAMILY,
    generate_labelled_paragraphs,
    templates,
)
from lapledger.llm.rows import attach, row_key, store, text

# Word prefixes that indicate a paragraph is about licensing or terms of use.
_CUE_PATTERN = (
    "licen|unlicen|copyright|rights|permission|redistribut|public domain|proprietary"
    "|creative commons|cc[ -]by|cc0|gpl|lgpl|agpl|mpl|bsd|apache"
)

MIN_SIMILARITY = 0.75

_TOKEN_PATTERN = "[a-z0-9]+"
_MAX_FEATURES = 1 << 15
_NEGATIVE_SAMPLE_CHARS = 200


@dataclass(frozen=True)
class LicenseClassifier:
    """A calibrated linear model with one weight per family for each of up to ``_MAX_FEATURES`` n-grams."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]


def fit_classifier(
    labelled: DataFrame,
    max_rows: int = 20_000,
    reg_param: float = 1e-3,
    max_iter: int = 40,
) -> LicenseClassifier:
    """Fit on up to ``max_rows`` rows of ``family`` and ``paragraph``, holding out a fifth for calibration."""
    valid_df = labelled.filter(
        "family IS NOT NULL AND paragraph IS NOT NULL"
    ).withColumn("lot", xxhash64("paragraph"))
    sample = store(
        valid_df.orderBy("lot")
        .limit(max_rows)
        .select("family", "lot", _extract_ngrams(col("paragraph")))
    )
    families = sorted(
        {
            UNKNOWN_FAMILY,
            *(row.family for row in sample.select("family").distinct().collect()),
        }
    )
    vectorizer = CountVectorizer(
        inputCol="ngrams", outputCol="features", vocabSize=_MAX_FEATURES, minDF=3
    ).fit(sample)
    dataset = vectorizer.transform(sample).withColumn(
        "label", array_position(lit(families), col("family")) - 1
    )
    is_held_out = pmod("lot", 5) == 0
    model = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=max_iter,
    ).fit(dataset.filter(~is_held_out))

    held_out = (
        model.transform(dataset.filter(is_held_out))
        .select("rawPrediction", "label")
        .collect()
    )
    scale = _fit_calibration_scale(
        np.array([row[0].toArray() for row in held_out]),
        np.array([row[1] for row in held_out]),
    )
    weights = scale * model.coefficientMatrix.toArray().T
    return LicenseClassifier(
        families[: model.numClasses],
        (scale * model.interceptVector.toArray()).tolist(),
        {
            ngram: row.tolist()
            for ngram, row in zip(vectorizer.vocabulary, weights)
            if row.any()
        },
    )


def fit_default_classifier(
    docs: DataFrame, n_negatives: int = 300, per_family: int = 150
) -> LicenseClassifier:
    """Fit on synthetic notices from ``license_texts`` and ``n_negatives`` short non-notice paragraphs from ``docs``."""
    paragraphs = _explode_paragraphs(docs, "\n").filter(
        octet_length("paragraph").between(1, _NEGATIVE_SAMPLE_CHARS)
    )
    negatives = paragraphs.filter(~_is_notice_candidate(MIN_SIMILARITY)).select(
        "paragraph"
    )
    sampled_rows = negatives.orderBy(xxhash64("paragraph")).limit(n_negatives).collect()
    labelled = generate_labelled_paragraphs(
        [row.paragraph for row in sampled_rows], per_family
    )
    return fit_classifier(
        _create_literal_df(
            docs.sparkSession, labelled, family="string", paragraph="string"
        )
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_confidence: float = 0.5,
    min_similarity: float = MIN_SIMILARITY,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Add a ``notices`` column, and a ``licenses`` column with the sorted families of the confirmed notices.

    A notice is a paragraph that is confirmed, or mentions licences, copyright or permissions. Each one records its
    ``paragraph_no``, the predicted ``family`` and its ``confidence``, the ``similarity`` (the largest fraction of a
    template's n-grams that it contains) and whether it is ``confirmed``. Below ``min_confidence`` the family is
    ``unknown``. Each paragraph is assigned one family, with ties broken alphabetically.

    Null and empty texts have no notices, and duplicate rows get identical notices. Texts are never truncated,
    empty input gives empty output, and the added columns overwrite existing columns of the same name.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie in (0, 1].")
    spark = docs.sparkSession
    families = classifier.families
    keys = ["row_key", "paragraph_no"]
    paragraphs = _explode_paragraphs(docs, paragraph_break).filter(
        _is_notice_candidate(min_similarity)
    )
    candidates = store(
        paragraphs.select(
            *keys, _has_cue().alias("has_cue"), _extract_ngrams(col("paragraph"))
        ).distinct()
    )
    weights = _create_literal_df(
        spark, classifier.weights.items(), ngram="string", weights="array<double>"
    )
    logits = (
        zeroifnull(F.sum(col("weights")[i])) + intercept
        for i, intercept in enumerate(classifier.intercepts)
    )
    max_logit = array_max("logits")
    confidence = 1 / aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    family = lit(families)[array_position("logits", max_logit) - 1]
    predictions = (
        candidates.select(*keys, explode("ngrams").alias("ngram"))
        .join(broadcast(weights), "ngram", "left")
        .groupBy(*keys)
        .agg(array(*logits).alias("logits"))
        .withColumn("confidence", confidence)
        .withColumn(
            "family",
            when(col("confidence") >= min_confidence, family).otherwise(UNKNOWN_FAMILY),
        )
    )

    templates_df = _create_literal_df(
        spark, templates().items(), family="string", templates="array<string>"
    )
    similarities = transform(
        "templates",
        lambda template: size(array_intersect(template, "ngrams")) / size(template),
    )
    notice_struct = struct(
        "paragraph_no", "family", "confidence", "similarity", "confirmed"
    )
    notices_by_doc = (
        predictions.join(candidates, keys)
        .join(
            broadcast(
                templates_df.withColumn(
                    "templates", transform("templates", _extract_ngrams)
                )
            ),
            "family",
            "left",
        )
        .withColumn("similarity", coalesce(array_max(similarities), lit(0.0)))
        .withColumn("confirmed", col("similarity") >= min_similarity)
        .filter("confirmed OR has_cue")
        .groupBy("row_key")
        .agg(array_sort(collect_list(notice_struct)).alias("notices"))
    )
    annotated_docs = attach(docs, notices_by_doc).withColumn(
        "notices", coalesce("notices", array())
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    return annotated_docs.withColumn(
        "licenses", array_sort(array_distinct(confirmed["family"]))
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so tasks can read it without a Python worker."""
    rows_json = lit(json.dumps([dict(zip(column_types, row)) for row in rows]))
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{fields}>>"))
    )


def _explode_paragraphs(docs: DataFrame, paragraph_break: str) -> DataFrame:
    texts = docs.select(row_key(), text())
    return texts.select(
        "row_key",
        posexplode(split("text", paragraph_break)).alias("paragraph_no", "paragraph"),
    )


def _anchor_at_word_start(pattern: str) -> str:
    return f"(?i)(?<![a-z])(?:{pattern})"


def _has_cue() -> Column:
    return col("paragraph").rlike(_anchor_at_word_start(_CUE_PATTERN))


def _is_notice_candidate(min_similarity: float) -> Column:
    keyword_pattern = "|".join(sorted(set(_select_keywords(min_similarity)))).replace(
        "license", "licen[cs]e"
    )
    return col("paragraph").rlike(
        _anchor_at_word_start(f"{_CUE_PATTERN}|(?:{keyword_pattern})(?![a-z])")
    )


def _select_keywords(min_similarity: float) -> Iterator[str]:
    """Yield template keywords such that reaching ``min_similarity`` requires at least one. Prefers long, rare words."""
    tokenized = [
        re.findall(_TOKEN_PATTERN, template.lower())
        for template in chain.from_iterable(templates().values())
    ]
    word_counts = Counter(chain.from_iterable(tokenized))
    for words in tokenized:
        ngrams = remaining = {*zip(words), *pairwise(words)}
        for word in sorted(words, key=lambda w: (-len(w), word_counts[w])):
            if len(remaining) / len(ngrams) < min_similarity:
                break
            remaining = {ngram for ngram in remaining if word not in ngram}
            yield word


def _extract_ngrams(paragraph: Column) -> Column:
    """Return the distinct unigrams and bigrams of a paragraph's lower-cased ASCII words."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(get(words, i - 1), lit(" "), word)
        )
        return array_distinct(concat(words, array_compact(bigrams)))

    normalized = replace(lower(paragraph), lit("licence"), lit("license"))
    return evaluate_once(
        regexp_extract_all(normalized, lit(_TOKEN_PATTERN), 0), add_bigrams
    ).alias("ngrams")


def _fit_calibration_scale(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the logit scale that minimizes held-out cross-entropy. Labels are smoothed, as in Platt scaling."""
    if not len(labels):
        return 1.0
    n_rows, n_classes = logits.shape
    targets = (n_rows * (labels[:, None] == np.arange(n_classes)) + 1) / (
        n_rows + n_classes
    )

    def loss(scale: float) -> float:
        return float(
            (
                np.logaddexp.reduce(scale * logits, axis=1)
                - (targets * scale * logits).sum(axis=1)
            ).sum()
        )

    return float(min(np.geomspace(0.25, 4, 33), key=loss))
