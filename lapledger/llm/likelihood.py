"""Scores documents by their likelihood under a unigram subword model, marginalised over all segmentations.

The subword pieces come from an existing vocabulary and stay fixed. Their scores initialise the model, which is then
fitted to the training documents by expectation maximisation (EM).

Pieces never cross word boundaries, so a document's lattice factorises into per-word lattices and the forward algorithm
runs once per distinct word in the corpus. Scores for a bounded number of the most frequent words are broadcast for a
map-side lookup. Only the remaining words, none of which is a hot key, go through a shuffle join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from lapledger.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    sum_segments,
    rebatch_by_size,
)
from lapledger.llm.kernels.lattice import Lattice, PieceTrie
from lapledger.llm.kernels.words import split_words
from lapledger.llm.rows import salted_lookup, store, text
from lapledger.llm.vocabulary import Vocabulary
from lapledger.workspace import get_shuffle_partitions

_WORD_SCORE_SCHEMA = (
    "word string, n_uses bigint, n_known bigint, base_score double, score double"
)
_SUM_COLUMNS = ("n_known", "base_score", "score")

_MAX_FREQUENT_WORD_BYTES = 64
_TEXT_BATCH_BYTES = 1 << 22
_WORD_BATCH_BYTES = 1 << 16


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    passes: int = 2,
    prior_weight: float = 1000.0,
    n_frequent_words: int = 1 << 18,
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, and return one row of scores for every document.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A document's tokens are its words plus an
    end-of-sequence (EOS) token.

    - ``score`` is the log10 probability of the tokens. The vocabulary's probabilities act as a prior worth
      ``prior_weight`` pieces of training text, and are used as is when ``passes`` is 0.
    - ``base_score`` is the log10 probability under a baseline whole-token model with add-one smoothing.
    - ``n_tokens`` counts the document's tokens, ``n_known`` counts those seen in training, and ``train_tokens`` is the
      total number of training tokens.

    Null or empty text has only the EOS token. Duplicate rows each count in training and get identical scores. Without
    training data, scores come from the vocabulary alone. ``n_frequent_words`` limits the broadcast size and does not
    affect the result. Text is never truncated, empty input gives empty output, and other columns are ignored.
    """
    is_held_out = coalesce(
        lit(False) if held_out is None else held_out, lit(False)
    ).alias("held_out")
    texts = docs.select(col("doc_id").cast("bigint"), is_held_out, text())
    batch_counts = texts.drop("doc_id").mapInArrow(
        _count_words, "word string, n_uses bigint, n_trained bigint"
    )
    counts = store(
        batch_counts.groupBy("word").agg(
            F.sum("n_uses").alias("n_uses"), F.sum("n_trained").alias("n_trained")
        )
    )
    [(n_words, n_distinct)] = counts.selectExpr(
        "coalesce(sum(n_trained), 0)", "count_if(n_trained > 0)"
    ).collect()
    n_eos = texts.filter("NOT held_out").count()
    base_total = n_words + n_eos + n_distinct + (n_eos > 0) + 1

    trie = PieceTrie(vocabulary.pieces)
    # The table is small but each row is expensive to process, so file-based partitioning would give too few tasks.
    words = counts.repartition(get_shuffle_partitions(docs.sparkSession), "word")
    probabilities = vocabulary.probabilities
    n_pieces = n_words
    for _ in range(passes):
        piece_counts = _compute_expected_piece_counts(
            words.filter("n_trained > 0"), trie, probabilities
        )
        n_pieces = piece_counts.sum()
        probabilities = (piece_counts + prior_weight * vocabulary.probabilities) / (
            n_pieces + prior_weight
        )
    eos_probability = (n_eos + 1) / (n_pieces + n_eos + 2)
    log_probs = np.log(probabilities * (1 - eos_probability))
    score_words = partial(
        _score_words, trie=trie, log_probs=log_probs, total=base_total
    )
    word_scores = store(words.mapInArrow(score_words, _WORD_SCORE_SCHEMA))

    return _sum_word_scores(texts, word_scores, n_frequent_words).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_eos > 0)).alias("n_known"),
        lit(n_words + n_eos).cast("bigint").alias("train_tokens"),
        (col("base_score") + math.log10((n_eos + 1) / base_total)).alias("base_score"),
        (col("score") + math.log10(eos_probability)).alias("score"),
    )


def _compute_expected_piece_counts(
    words: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece in the training words (the E-step)."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probs = np.log(probabilities)
        counts = np.zeros(len(probabilities))
        for batch in rebatch_by_size(batches, "word", _WORD_BATCH_BYTES):
            counts += Lattice(batch["word"], trie, log_probs).expected_counts(
                batch["n_trained"].to_numpy()
            )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})

    totals = (
        words.mapInArrow(count_pieces, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(probabilities))


def _sum_word_scores(
    texts: DataFrame, scores: DataFrame, n_frequent_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and the sums of its per-word ``scores``."""
    short_words = scores.filter(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    # Limit the number of broadcast words with a frequency histogram, which avoids sorting the words.
    histogram = (
        short_words.groupBy(floor(8 * log2("n_uses")).alias("step"))
        .count()
        .orderBy(desc("step"))
        .collect()
    )
    within_limit = np.cumsum([row["count"] for row in histogram]) <= n_frequent_words
    buckets = [row["step"] for row, fits in zip(histogram, within_limit) if fits]
    frequent = (
        short_words.filter(floor(8 * log2("n_uses")).isin(buckets))
        .drop("n_uses")
        .toArrow()
        .combine_chunks()
    )

    sum_frequent = partial(
        _sum_frequent_word_scores,
        frequent=texts.sparkSession.sparkContext.broadcast(frequent),
    )
    schema = "doc_id bigint, held_out boolean, n_words bigint, n_known bigint, base_score double, score double"
    partial_sums = store(
        texts.mapInArrow(sum_frequent, f"{schema}, rare array<string>").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_sums = (
        salted_lookup(
            partial_sums.select("row", explode("rare").alias("word")),
            scores,
            ["word"],
            "n_uses",
            col("row"),
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUM_COLUMNS
    }
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the lowercased words in ``texts``, and each text's offset into it."""
    words = split_words(pc.ascii_lower(texts))
    packed = words.data.tobytes().translate(None, b" \t\n\v\f\r")
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.lengths).astype(np.int32)),
        pa.py_buffer(packed),
    ]
    return pa.Array.from_buffers(pa.string(), len(words.starts), buffers), words.offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _TEXT_BATCH_BYTES):
        words, offsets = _tokenize(batch["text"])
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "n_uses": np.bincount(word_ids, minlength=n_distinct),
                "n_trained": np.bincount(word_ids[train_mask], minlength=n_distinct),
            }
        )


def _score_words(
    batches: Iterator[pa.RecordBatch],
    trie: PieceTrie,
    log_probs: np.ndarray,
    total: int,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "word", _WORD_BATCH_BYTES):
        n_trained = batch["n_trained"].to_numpy()
        yield pa.record_batch(
            {
                "word": batch["word"],
                "n_uses": batch["n_uses"],
                "n_known": (n_trained > 0).astype(np.int64),
                "base_score": np.log10((n_trained + 1) / total),
                "score": Lattice(batch["word"], trie, log_probs).log_probabilities()
                / math.log(10),
            }
        )


def _sum_frequent_word_scores(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum each document's scores for words in the broadcast table, and list the unmatched words in ``rare``."""
    lookup = frequent.value
    for batch in rebatch_by_size(batches, "text", _TEXT_BATCH_BYTES):
        words, offsets = _tokenize(batch["text"])
        indices = (
            pc.index_in(words, value_set=lookup["word"])
            .fill_null(len(lookup))
            .to_numpy()
        )
        rare_positions = np.flatnonzero(indices == len(lookup))
        columns = {name: np.append(lookup[name].to_numpy(), 0) for name in _SUM_COLUMNS}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": np.diff(offsets),
                **{
                    name: sum_segments(values[indices], offsets, values.dtype)
                    for name, values in columns.items()
                },
                "rare": to_list_array(
                    np.searchsorted(rare_positions, offsets), words.take(rare_positions)
                ),
            }
        )
