"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

1. A *seed* is a word n-gram from an item that is unlikely to occur by chance, based on the corpus frequency of its
   words. The n-gram's own frequency is unreliable, because a widely leaked item makes its n-grams common.
2. A fixed-size Bloom filter selects the documents that may contain a seed. These are joined to items on the seed hash,
   so the benchmark can be any size and clean documents are not shuffled.
3. Each pair is scored by Smith-Waterman alignment of the item against the passages around its seeds, allowing for word
   substitutions, insertions and deletions. A seed can occur in any number of items. Items are paired and aligned in
   blocks, within which variants that differ only in words absent from the passage share a cached alignment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from lapledger.llm.kernels.alignment import MATCH, Alignment, align
from lapledger.llm.kernels.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from lapledger.llm.kernels.words import LETTERS_AND_DIGITS, ngrams, split_words
from lapledger.llm.rows import attach, row_key, salted_lookup, store, text

_TOKENIZED_SCHEMA = (
    "key binary, words array<bigint>, ngrams array<struct<seed: bigint, place: bigint>>"
)
_ALIGNMENT_SCHEMA = (
    "row_key binary, item_id bigint, n_item_words bigint, n_template_words bigint, "
    "score bigint, first_word bigint, end_word bigint"
)

_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_ENTRY = 512
_ITEMS_PER_BLOCK = 256


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a passage is a copy of a benchmark item.

    A seed is an n-gram of ``seed_words`` words whose probability of starting at any given position is at most
    ``max_seed_chance``, regardless of how many items contain it. An item with fewer than ``min_seeds`` such n-grams
    falls back to its rarest ones.

    An alignment scores +2 per matching word and -1 per mismatch or gap. A copy must reach ``min_similarity`` times the
    item's maximum score, and at least the score of ``min_words`` matches unless the item is shorter. The score of
    ``enough_words`` matches is always sufficient, so excerpts of long items are detected.

    Text that occurs in more than ``max_seed_items`` items is *shared*. If it covers at least ``min_similarity`` of an
    item, it is treated as item content and gets its own ``min_seeds``. Otherwise it is treated as a prompt template:
    an excerpt with only template seeds must reach the score of the template plus ``min_words`` more matches.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-9
    max_seed_items: int = 64
    min_seeds: int = 8
    min_similarity: float = 0.4
    min_words: int = 7
    enough_words: int = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matches against ``benchmark`` (``item_id``, ``text``).

    Each leak contains the ``item_id``, the alignment ``score``, the ``similarity`` (1 for a complete verbatim copy) and
    the document span from ``first_word`` to ``end_word`` (exclusive). Leaks are sorted by descending similarity, then
    by ``item_id``.

    Words are lowercased runs of letters and digits; all non-ASCII characters count as letters. Items with identical
    words are deduplicated, keeping the smallest id. Texts and items that are null or shorter than a seed never match,
    and an empty benchmark flags no documents. Duplicate rows get the same leaks.
    Texts are never truncated, empty input gives empty output, and added columns overwrite columns of the same name.
    """
    leak = struct(
        (-col("similarity")).alias("order"),
        "item_id",
        "score",
        "similarity",
        "first_word",
        "end_word",
    )
    sorted_leaks = transform(
        array_sort(collect_list(leak)), lambda x: x.dropFields("order")
    )
    annotated_docs = attach(
        docs,
        _find_leaks(docs, benchmark, rules)
        .groupBy("row_key")
        .agg(sorted_leaks.alias("leaks")),
    )
    return annotated_docs.withColumns(
        {"contaminated": isnotnull("leaks"), "leaks": coalesce("leaks", array())}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    return attach(
        docs,
        _find_leaks(docs, benchmark, rules).select("row_key").distinct(),
        "left_anti",
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), text())
    items = _deduplicate_items(benchmark, rules.seed_words)
    seeds = _select_rare_seeds(items, _compute_word_surprisals(texts, items), rules)

    scan = partial(
        _tokenize_batches,
        n=rules.seed_words,
        wanted=_build_bloom_filter(seeds.select("seed")),
    )
    candidates = store(
        texts.mapInArrow(scan, _TOKENIZED_SCHEMA)
        .withColumnRenamed("key", "row_key")
        .dropDuplicates(["row_key"])
    )
    hits = candidates.select("row_key", inline("ngrams"))
    # The inverted index has one row per seed and item block, so each hit joins to every block for its seed.
    posting = struct("item_key", col("place").alias("item_place"), "n_template_words")
    seed_index = store(
        seeds.groupBy("seed", _assign_item_block(col("n_items")))
        .agg(collect_list(posting).alias("uses"))
        .join(hits.groupBy("seed").agg(count("*").alias("n_hits")), "seed")
    )
    shifts = array_sort(collect_set(col("place") - col("item_place")))
    pairs = store(
        salted_lookup(hits, seed_index, ["seed"], "n_hits", col("row_key"))
        .select("row_key", "place", inline("uses"))
        .groupBy("row_key", "item_key")
        .agg(
            shifts.alias("shifts"), F.min("n_template_words").alias("n_template_words")
        )
        .select("*", _assign_item_block(count("*").over(Window.partitionBy("row_key"))))
    )
    paired_items = store(
        items.select("item_key", "item_id", col("words").alias("item_words")).join(
            pairs.groupBy("item_key").agg(count("*").alias("n_pairs")), "item_key"
        )
    )
    paired_texts = (
        pairs.select("row_key", "block")
        .distinct()
        .join(candidates.select("row_key", "words"), "row_key")
    )
    alignments = (
        salted_lookup(pairs, paired_items, ["item_key"], "n_pairs", col("row_key"))
        .groupBy("row_key", "block")
        .agg(
            collect_list(
                struct("item_id", "item_words", "n_template_words", "shifts")
            ).alias("pairs")
        )
        .join(paired_texts, ["row_key", "block"])
        .mapInArrow(_align_pairs, _ALIGNMENT_SCHEMA)
    )

    n_words = col("n_item_words")
    item_threshold = greatest(
        rules.min_similarity * n_words, least(n_words, lit(rules.min_words))
    )
    template_threshold = when(
        col("n_template_words") > 0, col("n_template_words") + rules.min_words
    )
    excerpt_threshold = greatest(lit(rules.enough_words), template_threshold)
    leaks = alignments.filter(
        col("score") >= MATCH * least(item_threshold, excerpt_threshold)
    )
    return leaks.withColumn("similarity", col("score") / (MATCH * n_words))


def _assign_item_block(n_items: Column) -> Column:
    """Hash ``item_key`` to a ``block``, deriving the number of blocks from ``n_items``."""
    return pmod(xxhash64("item_key"), ceil(n_items / _ITEMS_PER_BLOCK)).alias("block")


def _deduplicate_items(benchmark: DataFrame, n: int) -> DataFrame:
    """Return ``item_key``, ``item_id``, ``words`` and ``ngrams`` for each distinct item with at least one n-gram."""
    keyed_items = benchmark.select(col("item_id").cast("bigint").alias("key"), text())
    tokenized = keyed_items.mapInArrow(
        partial(_tokenize_batches, n=n, wanted=None),
        _TOKENIZED_SCHEMA.replace("key binary", "key bigint"),
    )
    distinct_items = tokenized.groupBy("words").agg(
        F.min("key").alias("item_id"), first("ngrams").alias("ngrams")
    )
    return store(distinct_items.withColumn("item_key", monotonically_increasing_id()))


def _compute_word_surprisals(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return each item ``word`` with its count in the items (``n_uses``) and its negative log corpus frequency."""
    words = store(
        items.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_uses"))
    )
    count_item_words = partial(
        _count_words, wanted=_build_bloom_filter(words.select("word"))
    )
    batch_counts = texts.select("text").mapInArrow(
        count_item_words, "word bigint, n bigint"
    )
    corpus_counts = store(batch_counts.groupBy("word").agg(F.sum("n").alias("n")))
    [(total_words,)] = corpus_counts.select(F.sum("n")).collect()
    surprisal = math.log((total_words or 0) + 1) - log(coalesce("n", lit(0)) + 1)
    return store(
        words.join(corpus_counts, "word", "left").select(
            "word", "n_uses", surprisal.alias("surprisal")
        )
    )


def _select_rare_seeds(
    items: DataFrame, surprisals: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Select the ``seed`` hashes for each ``item_key``, with their position (``place``) and item count (``n_items``).

    ``n_template_words`` is the length of the item's prompt template for seeds inside the template, and 0 otherwise.
    """
    words = items.select("item_key", posexplode("words").alias("place", "word"))
    ngram_window = (
        Window.partitionBy("item_key")
        .orderBy("place")
        .rowsBetween(0, rules.seed_words - 1)
    )
    ngram_surprisals = salted_lookup(
        words, surprisals, ["word"], "n_uses", col("item_key")
    ).select(
        "item_key",
        col("place").cast("bigint"),
        F.sum("surprisal").over(ngram_window).alias("surprisal"),
    )
    item_ngrams = items.select("item_key", inline("ngrams"))
    item_counts = store(
        item_ngrams.groupBy("seed").agg(count_distinct("item_key").alias("n_items"))
    )
    item_window = Window.partitionBy("item_key")
    overlap = rules.seed_words - 1
    n_shared_words = count_if("is_shared").over(item_window) + overlap
    is_template = col("is_shared") & (
        n_shared_words < rules.min_similarity * (count("*").over(item_window) + overlap)
    )
    rarity_window = Window.partitionBy("item_key", "is_shared").orderBy(
        desc("surprisal"), "place"
    )
    is_required_seed = (col("rank") <= rules.min_seeds) & (col("n_template_words") == 0)
    return store(
        salted_lookup(item_ngrams, item_counts, ["seed"], "n_items", col("item_key"))
        .join(ngram_surprisals, ["item_key", "place"])
        .withColumn("is_shared", col("n_items") > rules.max_seed_items)
        .withColumn("n_template_words", when(is_template, n_shared_words).otherwise(0))
        .withColumn("rank", row_number().over(rarity_window))
        .filter(
            is_required_seed | (col("surprisal") >= -math.log(rules.max_seed_chance))
        )
        .select("seed", "item_key", "place", "n_items", "n_template_words")
    )


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter (up to 32 MB) of a single hash column. Each hash sets three bits in one 64-bit block."""
    n_blocks = (
        min(
            1 << (hashes.count() * _FILTER_BITS_PER_ENTRY).bit_length(),
            _MAX_FILTER_BITS,
        )
        // 64
        or 1
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    blocks = (
        hashes.toDF("hash")
        .groupBy(expr(f"hash & {n_blocks - 1}"))
        .agg(expr(f"bit_or({bits})"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the Bloom filter."""
    candidate_indices = np.arange(len(hashes))
    for shift in (40, 46, 52):
        is_set = (
            blocks[hashes & len(blocks) - 1] >> (hashes >> shift & 63) & 1
        ).astype(bool)
        candidate_indices = candidate_indices[is_set]
        hashes = hashes[is_set]
    return candidate_indices


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    return words.hashes(), words.offsets


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of words that pass the ``wanted`` Bloom filter. All others are counted under null."""
    for batch in rebatch_by_size(batches, "text", 1 << 21):
        hashes = _hash_words(batch["text"])[0].view(np.int64)
        words, counts = np.unique(
            hashes[_probe_bloom_filter(hashes, wanted.value)], return_counts=True
        )
        words = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
        yield pa.record_batch(
            {"word": words, "n": np.append(counts, len(hashes) - counts.sum())}
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], n: int, wanted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield each text's words and the n-grams that pass the optional ``wanted`` filter, skipping texts with none."""
    for batch in rebatch_by_size(batches, "text"):
        words, offsets = _hash_words(batch["text"])
        all_ngrams = ngrams(words, offsets, n)
        selection = (
            slice(None)
            if wanted is None
            else _probe_bloom_filter(all_ngrams.hashes.view(np.int64), wanted.value)
        )
        hashes, text_indices, starts = (values[selection] for values in all_ngrams)
        rows, ngram_counts = np.unique(text_indices, return_counts=True)
        lengths = np.diff(offsets)[rows]
        ngram_structs = pa.StructArray.from_arrays(
            [hashes.view(np.int64), starts - offsets[text_indices]], ["seed", "place"]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "words": to_list_array(
                    lengths_to_offsets(lengths),
                    words.view(np.int64)[concat_ranges(offsets[rows], lengths)],
                ),
                "ngrams": to_list_array(
                    lengths_to_offsets(ngram_counts), ngram_structs
                ),
            }
        )


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best alignment for each pair. A seed's *shift* is the item's implied start position in the document."""
    for batch in batches:
        words, offsets = flatten_lists(batch["words"])
        pairs = batch["pairs"].flatten()
        rows = batch["pairs"].value_parent_indices().to_numpy()
        item_words, item_offsets = flatten_lists(pairs.field("item_words"))
        all_shifts, shift_offsets = flatten_lists(pairs.field("shifts"))
        best_alignments = np.zeros((len(rows), 3), np.int64)
        for pair_idx, row in enumerate(rows):
            if pair_idx == 0 or row != rows[pair_idx - 1]:
                cache = {}
            document = words[offsets[row] : offsets[row + 1]]
            item = item_words[item_offsets[pair_idx] : item_offsets[pair_idx + 1]]
            shifts = all_shifts[shift_offsets[pair_idx] : shift_offsets[pair_idx + 1]]
            # Each match offsets the penalty of two insertions, so no alignment through a seed extends past this margin.
            margin = 2 * len(item)
            for shift_group in np.split(
                shifts, np.flatnonzero(np.diff(shifts) > len(item) + 2 * margin) + 1
            ):
                passage_start = max(shift_group[0] - margin, 0)
                score, start, end = _align_cached(
                    item,
                    document,
                    passage_start,
                    shift_group[-1] + len(item) + margin,
                    cache,
                )
                if score > best_alignments[pair_idx, 0]:
                    best_alignments[pair_idx] = (
                        score,
                        passage_start + start,
                        passage_start + end,
                    )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(rows),
                "item_id": pairs.field("item_id"),
                "n_item_words": np.diff(item_offsets),
                "n_template_words": pairs.field("n_template_words"),
                **dict(
                    zip(("score", "first_word", "end_word"), best_alignments.T.copy())
                ),
            }
        )


def _align_cached(
    item: np.ndarray, document: np.ndarray, start: int, end: int, cache: dict
) -> Alignment:
    """Align ``item`` to a passage. Words absent from it all score the same, so variants can share a ``cache`` entry."""
    passage = document[start:end]
    in_passage = np.isin(item, passage)
    cache_key = start, len(passage), in_passage.tobytes(), item[in_passage].tobytes()
    if cache_key not in cache:
        cache[cache_key] = align(item, passage)
    return cache[cache_key]
