"""Iterative graph algorithms on DataFrames.

Each iteration is materialized to shared storage, so query plans stay short and losing an executor costs at most one
iteration.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, xxhash64

from lapledger.operators.joins import sort_merge_join, lookup
from lapledger.workspace import materialize, get_shuffle_partitions

_LEVELS_PER_MERGE = 16


def compute_hop_distances(nodes: DataFrame) -> DataFrame:
    """Return the ``depth`` of each ``node``: its hop count from the nearest ``is_seed`` node, or null if unreachable.

    ``nodes`` is a materialized table with one row per node and its adjacency list in ``targets``. Targets missing from
    ``nodes`` are ignored. Uses breadth-first search with no depth limit. Edges are partitioned by source once, and each
    level joins only its frontier to them.
    """
    edges = nodes.select("node", explode("targets").alias("target"))
    edges = (
        edges.repartition(get_shuffle_partitions(nodes.sparkSession), "node")
        .sortWithinPartitions("node")
        .persist()
    )
    try:
        edges.count()
        visited = frontier = nodes.filter("is_seed").selectExpr("node", "0 AS depth")
        for depth in count(1):
            neighbors = (
                edges.join(frontier, "node", "semi")
                .selectExpr("target AS node")
                .distinct()
            )
            frontier = materialize(
                neighbors.join(visited, "node", "anti").withColumn("depth", lit(depth))
            )
            if frontier.isEmpty():
                return sort_merge_join(nodes.select("node"), visited, ["node"], "left")
            visited = visited.union(frontier)
            if depth % _LEVELS_PER_MERGE == 0:
                visited = materialize(visited)
    finally:
        edges.unpersist()


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the node with the lowest seeded hash reachable within any one edge batch."""

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(
                [batch["source"], batch["target"]]
            ).dictionary_encode()
            sources, targets = nodes.indices.to_numpy().reshape(2, -1)
            hashes = np.empty(len(nodes.dictionary), np.int64)
            hashes[sources], hashes[targets] = (
                batch["source_lot"].to_numpy(),
                batch["target_lot"].to_numpy(),
            )
            hash_order = np.argsort(hashes)
            # Roots are stored as ranks in hash order. Each node starts as its own root.
            roots = np.argsort(hash_order)
            while (roots[sources] != roots[targets]).any():
                # Point each edge's endpoints and their roots to the smaller root, then apply pointer jumping.
                min_roots = np.minimum(roots[sources], roots[targets])
                for indices in (
                    hash_order[roots[sources]],
                    hash_order[roots[targets]],
                    sources,
                    targets,
                ):
                    np.minimum.at(roots, indices, min_roots)
                roots = roots[hash_order[roots]]
            root_idx = hash_order[roots]
            yield pa.record_batch(
                {
                    "node": nodes.dictionary,
                    "lot": hashes[root_idx],
                    "root": nodes.dictionary.take(root_idx),
                }
            )

    node_type = edges.schema["source"].dataType.simpleString()
    return (
        edges.withColumns(
            {
                f"{endpoint}_lot": xxhash64(lit(seed), endpoint)
                for endpoint in ("source", "target")
            }
        )
        .mapInArrow(find_batch_roots, f"node {node_type}, lot bigint, root {node_type}")
        .groupBy("node")
        .agg(expr("min(struct(lot, root)).root AS root"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return canonical_edges.filter("source != target").distinct()


def _renamed(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup(
        df, roots.selectExpr(f"node AS {column}", "root AS _renamed"), [column]
    )
    return joined.withColumn(column, coalesce("_renamed", column)).drop("_renamed")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``component`` and ``n_members`` for each ``node`` linked to another by a ``source``-``target`` edge.

    Each component is identified by its smallest node. Uses randomized contraction (Bögeholz, Brand and Todor, 2020):
    each iteration merges nodes into nodes with a lower hash, shrinking the graph by a constant fraction even along
    chains. Following paths within each edge batch, beyond direct neighbors, saves the last several iterations.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        roots = materialize(_find_local_roots(edges, seed=len(contractions)))
        contractions.append(roots)
        edges = materialize(
            _normalize_edges(
                _renamed(_renamed(edges, "source", roots), "target", roots)
            )
        )

    labels = edges.selectExpr("source AS node", "source AS root").limit(0)
    for roots in reversed(contractions):
        labels = _renamed(roots, "root", labels)
    labels = materialize(labels)
    components = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("n_members")
    )
    return lookup(labels, components, ["root"]).drop("root")
