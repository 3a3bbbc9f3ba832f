"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in *tiles* within one size band. In each tile, popcounts of hashed bitmaps give an upper bound
on every overlap, and the few remaining candidate pairs are intersected as sorted arrays. To avoid quadratic work, each
band is first divided into *neighbourhoods*, with no false negatives. Similar sets always share several signatures (see
``kernels.shingles``), so each set can skip its most frequent ones, such as those from a widely quoted passage. The
smallest set id for each signature is its leader, and sets that share a leader form a neighbourhood. Shingles are
shuffled only for texts that have a neighbour, and identical texts are deduplicated.

A neighbourhood that is too large for one tile is split into blocks. For clustering, each block is first compared with
the next, which connects a large cluster of near duplicates in linear time. After that, only the sets outside the
neighbourhood's largest cluster need to be compared with all the others.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from lapledger.llm.kernels.arrays import (
    mark_group_starts,
    flatten_lists,
    to_list_array,
    rebatch_by_size,
    rebatch_by_key,
)
from lapledger.llm.kernels.shingles import (
    N_BANDS,
    Tile,
    count_extra_signatures,
    build_shingle_sets,
    signatures,
)
from lapledger.llm.rows import (
    WORD_PATTERN,
    row_key,
    salted_lookup,
    store,
    materialize_step,
    text,
    cap_hot_key_duplicates,
    make_unique_column_name,
)
from lapledger.operators.graphs import connected_components

_SIGNATURE_SCHEMA = "text_key binary, row_key binary, doc_id bigint, n_shingles bigint, signatures array<bigint>"
_SHINGLE_SCHEMA = "set_id bigint, hoods array<struct<hood: bigint, n_sets: bigint>>, shingles array<bigint>"
_EDGE_SCHEMA = "source bigint, target bigint, jaccard double"

_SHINGLES_PER_BLOCK = 1 << 19
# In the chain pass a set goes to two tiles at any block size, so small blocks save comparisons with no extra replication.
_CHAIN_BLOCK_ROWS = 32


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 256,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each connected component of similar documents.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains its distinct
    sequences of ``shingle_words`` words, or the whole sequence if it is shorter. Two documents are similar if their
    Jaccard similarity (intersection over union) is greater than or equal to ``threshold``.

    A null or blank text has no shingles and forms its own component. Duplicate rows share a component. Rows with null
    ids are clustered normally, but a component's id is null only if it has no other id. ``block_rows`` does not affect
    the result.
    Texts are never truncated, empty input gives empty output, and added columns overwrite columns of the same name.
    """
    clusters = _SimilarityJoin(docs, shingle_words, threshold, block_rows).groups()
    key_col = make_unique_column_name(docs, "text_key")
    count_col = make_unique_column_name(docs, "n_rows")
    cluster_lookup = clusters.select(
        col("text_key").alias(key_col),
        col("n_rows").alias(count_col),
        "n_shingles",
        col("first.doc_id").alias("component_id"),
    )
    keyed_docs = docs.withColumn(key_col, _text_key()).drop(
        "n_shingles", "component_id"
    )
    return (
        salted_lookup(keyed_docs, cluster_lookup, [key_col], count_col, col("doc_id"))
        .withColumn(
            "component_id",
            when(col("n_shingles") > 0, col("component_id")).otherwise(col("doc_id")),
        )
        .drop(key_col, count_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 256,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each cluster from ``cluster_near_duplicates``.

    Rows with the same id and text are deduplicated. Blank texts with different ids are not considered duplicates.
    """
    # Signatures and shingles use about as much disk as the texts, so release them before shuffling the texts.
    clusters = materialize_step(
        lambda: _SimilarityJoin(docs, shingle_words, threshold, block_rows).groups()
    )
    canonical_keys = clusters.filter(
        "n_shingles > 0 AND row_key = first.row_key"
    ).select("row_key")
    blank_keys = docs.filter(~text().rlike(WORD_PATTERN)).select(row_key()).distinct()
    key_col = make_unique_column_name(docs, "key")
    rank_col = make_unique_column_name(docs, "place")
    non_text_cols = [
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.columns
        if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*non_text_cols)))
    # Rank before joining so that each task drops its local duplicates ahead of the single shuffle both steps share.
    ranked = docs.withColumn(key_col, row_key()).withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys.union(blank_keys).toDF(key_col), key_col)
        .drop(key_col, rank_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 256,
) -> DataFrame:
    """Return all pairs of distinct, similar texts (see ``cluster_near_duplicates``) with their ``jaccard`` similarity.

    Each text is identified by its smallest id, with the lower of the two in ``doc_id`` and the higher in ``other_id``.
    The number of pairs is quadratic in cluster size, so prefer clustering when individual pairs are not needed.
    """
    return _SimilarityJoin(docs, shingle_words, threshold, block_rows).pairs()


def _text_key() -> Column:
    return unhex(md5(text())).alias("text_key")


class _SimilarityJoin:
    """Self-join state: a corpus's distinct texts, plus the shingles and neighbourhoods of those that have neighbours."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_rows: int
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1 or block_rows < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words and block_rows must be positive."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._block_rows = block_rows
        self._texts = self._distinct_texts(docs, shingle_words)
        members = self._neighbourhoods()
        self._sizes = store(
            members.groupBy("hood").agg(count("*").alias("n_sets")).filter("n_sets > 1")
        )
        candidates = (
            salted_lookup(members, self._sizes, ["hood"], "n_sets", col("set_id"))
            .groupBy("set_id")
            .agg(collect_list(struct("hood", "n_sets")).alias("hoods"))
            .join(self._texts.select("set_id", "text_key"), "set_id")
        )
        texts = cap_hot_key_duplicates(
            docs.select(_text_key(), text()), "text_key", self._texts
        )
        texts = (
            texts.join(candidates, "text_key")
            .dropDuplicates(["text_key"])
            .drop("text_key")
        )
        self._sets = store(
            texts.mapInArrow(
                partial(_compute_shingles, n_words=shingle_words), _SHINGLE_SCHEMA
            )
        )

    def _distinct_texts(self, docs: DataFrame, shingle_words: int) -> DataFrame:
        keyed_docs = docs.select(
            _text_key(), row_key(), col("doc_id").cast("bigint"), text()
        )
        doc_signatures = keyed_docs.mapInArrow(
            partial(
                _compute_signatures, n_words=shingle_words, threshold=self._threshold
            ),
            _SIGNATURE_SCHEMA,
        )
        distinct_texts = doc_signatures.groupBy("text_key").agg(
            F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias(
                "first"
            ),
            count("*").alias("n_rows"),
            first("n_shingles").alias("n_shingles"),
            first("signatures").alias("signatures"),
        )
        return store(distinct_texts.withColumn("set_id", monotonically_increasing_id()))

    def _neighbourhoods(self) -> DataFrame:
        """Return one row per ``set_id`` and neighbourhood. The ``hood`` id encodes a leader and a size band."""
        postings = self._texts.select(
            "set_id", explode("signatures").alias("signature")
        )
        leaders = postings.groupBy("signature").agg(
            F.min("set_id").alias("leader"), count("*").alias("n_sets")
        )
        shared_postings = salted_lookup(
            postings,
            store(leaders.filter("n_sets > 1")),
            ["signature"],
            "n_sets",
            col("set_id"),
        )
        band = pmod("signature", N_BANDS)
        rank = row_number().over(
            Window.partitionBy("set_id", band).orderBy(desc("n_sets"), "signature")
        )
        n_to_skip = lit(
            count_extra_signatures(np.arange(N_BANDS), self._threshold).tolist()
        )[band]
        selective_postings = shared_postings.withColumn("rank", rank).filter(
            col("rank") > n_to_skip
        )
        return store(
            selective_postings.select(
                (col("leader") * N_BANDS + band).alias("hood"), "set_id"
            ).distinct()
        )

    def _n_blocks(self, n_sets: Column, in_chain: bool = False) -> Column:
        """Return the number of blocks for ``n_sets`` sets of a neighbourhood. Larger sets get fewer rows per block."""
        row_capacity = floor(_SHINGLES_PER_BLOCK / F.pow(2, pmod("hood", N_BANDS)))
        max_rows = (
            min(self._block_rows, _CHAIN_BLOCK_ROWS) if in_chain else self._block_rows
        )
        return ceil(n_sets / greatest(least(row_capacity, lit(max_rows)), lit(1)))

    def _compare(
        self,
        members: DataFrame,
        tile_keys: list[Column],
        on_right: Column,
        spanning: bool,
    ) -> DataFrame:
        partitioned = members.select(
            xxhash64("hood", *tile_keys).alias("tile"),
            on_right.alias("on_right"),
            "label",
            "shingles",
        ).repartition("tile")
        compare = partial(_compare_tiles, threshold=self._threshold, spanning=spanning)
        return partitioned.sortWithinPartitions("tile", "on_right").mapInArrow(
            compare, _EDGE_SCHEMA
        )

    def _chain_links(self) -> DataFrame:
        """Find edges within and between adjacent blocks. This fully covers neighbourhoods of one or two blocks."""
        n_blocks = self._n_blocks(col("n_sets"), in_chain=True)
        block = _assign_block(n_blocks)
        steps = sequence(
            greatest(block - 1, lit(0)), least(block, greatest(n_blocks - 2, lit(0)))
        )
        members = self._sets.select(
            "set_id", col("set_id").alias("label"), "shingles", inline("hoods")
        )
        return self._compare(
            members.withColumn("step", explode(steps)), [col("step")], lit(False), True
        )

    def _links_of_outsiders(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Compare all pairs in each neighbourhood, except those where both members are flagged ``is_inside``."""
        n_outer_blocks = self._n_blocks(col("n_sets") - col("n_inside"))
        n_inner_blocks = self._n_blocks(col("n_inside"))
        is_inside = col("is_inside")
        block_pairs = members.filter("n_inside < n_sets").withColumns(
            {
                "block": when(
                    is_inside, n_outer_blocks + _assign_block(n_inner_blocks)
                ).otherwise(_assign_block(n_outer_blocks)),
                "partner": explode(
                    sequence(
                        lit(0),
                        n_outer_blocks
                        + when(is_inside, 0).otherwise(n_inner_blocks)
                        - 1,
                    )
                ),
            }
        )
        tile_keys = [least("block", "partner"), greatest("block", "partner")]
        return self._compare(
            block_pairs, tile_keys, col("block") > col("partner"), spanning
        )

    def _components(self) -> DataFrame:
        """Return the connected component ``label`` of each ``set_id`` that is similar to another set."""
        labels = _label_components(self._chain_links())
        is_large = self._n_blocks(col("n_sets"), in_chain=True) > 2
        if self._sizes.filter(is_large).isEmpty():
            return labels

        members = (
            self._sets.join(labels, "set_id", "left")
            .select(
                "set_id",
                coalesce("label", "set_id").alias("label"),
                "shingles",
                inline("hoods"),
            )
            .filter(is_large)
        )
        largest_components = store(
            members.groupBy("hood", "n_sets", "label")
            .agg(count("*").alias("n_inside"))
            .groupBy("hood", "n_sets")
            .agg(
                F.max(struct("n_inside", col("label").alias("main_label"))).alias(
                    "main"
                )
            )
            .select("hood", "n_sets", "main.*")
        )
        members = salted_lookup(
            members.drop("n_sets"),
            largest_components,
            ["hood"],
            "n_sets",
            col("set_id"),
        )
        extra_edges = store(
            self._links_of_outsiders(
                members.withColumn("is_inside", expr("label = main_label")), True
            )
        )
        if extra_edges.isEmpty():
            return labels
        return _label_components(extra_edges.select("source", "target").union(labels))

    def groups(self) -> DataFrame:
        """Return each distinct text with its own first ``row_key`` and its cluster's canonical row (``first``)."""
        texts = store(
            self._texts.drop("signatures")
            .join(self._components(), "set_id", "left")
            .withColumns(
                {"row_key": col("first.row_key"), "is_linked": isnotnull("label")}
            )
        )
        linked = texts.filter("is_linked")
        canonical_rows = store(
            linked.groupBy("label").agg(
                F.min("first").alias("first"), count("*").alias("n_sets")
            )
        )
        clustered = salted_lookup(
            linked.drop("first"), canonical_rows, ["label"], "n_sets", col("set_id")
        ).drop("n_sets")
        return store(
            texts.filter("NOT is_linked")
            .unionByName(clustered)
            .drop("set_id", "label", "is_linked")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts."""
        members = self._sets.select(
            "set_id", col("set_id").alias("label"), "shingles", inline("hoods")
        )
        edges = self._links_of_outsiders(
            members.withColumns({"n_inside": lit(0), "is_inside": lit(False)}), False
        )
        edges = edges.selectExpr(
            "least(source, target) AS source",
            "greatest(source, target) AS target",
            "jaccard",
        )
        edges = edges.distinct()
        for end in ("source", "target"):
            edges = edges.join(
                self._texts.selectExpr(f"set_id AS {end}", f"first.doc_id AS {end}_id"),
                end,
            )
        ids = array_sort(array("source_id", "target_id"))
        return edges.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("hood", "set_id"), n_blocks)


def _label_components(edges: DataFrame) -> DataFrame:
    return store(
        connected_components(edges).selectExpr("node AS set_id", "component AS label")
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], n_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        shingles, offsets = build_shingle_sets(batch["text"], n_words)
        signature_values, signature_offsets = signatures(shingles, offsets, threshold)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("text_key", "row_key", "doc_id")},
                "n_shingles": np.diff(offsets),
                "signatures": to_list_array(signature_offsets, signature_values),
            }
        )


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        shingles, offsets = build_shingle_sets(batch["text"], n_words)
        yield batch.select(["set_id", "hoods"]).append_column(
            "shingles", to_list_array(offsets, shingles.view(np.int64))
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        shingles, offsets = flatten_lists(batch["shingles"])
        labels = batch["label"].to_numpy()
        on_right = batch["on_right"].to_numpy(zero_copy_only=False)
        edges = []
        for start, end in pairwise(
            [*np.flatnonzero(mark_group_starts(batch["tile"].to_numpy())), len(batch)]
        ):
            tile, tile_labels = (
                Tile(shingles.view(np.uint64), offsets[start : end + 1], threshold),
                labels[start:end],
            )
            tile_edges = tile.links(
                tile_labels, np.count_nonzero(~on_right[start:end]), spanning
            )
            edges += [
                (tile_labels[i], tile_labels[j], jaccard)
                for i, j, jaccard in tile_edges
            ]
        if edges:
            yield pa.record_batch(
                [np.array(column) for column in zip(*edges)],
                ["source", "target", "jaccard"],
            )
