"""Distributed connected components, computed by alternating large-star and small-star steps."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for every non-root node, where `root` is the smallest node in its component.

    `edges` holds the output of `compute_star_edges` for arbitrary subgraphs. Each iteration partitions the edges by
    node, merges the components within each partition, and then repoints each edge to its root's own root. Each
    partition emits at most one edge per node and edges are deduplicated, so a node's out-degree never exceeds the
    number of partitions and is usually one or two. Roots can be hot keys, so the join on them is salted.
    """
    while True:
        stars = materialize(
            edges.distinct()
            .repartition("node")
            .mapInArrow(_merge_star_edges, EDGE_SCHEMA),
            "stars",
        )
        endpoints = stars.select("node", F.lit(1).alias("leaving")).union(
            stars.select("root", F.lit(0))
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("leaving").alias("leaving"), (F.min("leaving") == 0).alias("is_root")
        )
        if degrees.filter("leaving > 1 OR (leaving = 1 AND is_root)").count() == 0:
            return stars
        next_roots = stars.groupBy(F.col("node").alias("root")).agg(
            F.min(stars.root).alias("onward")
        )
        joined = skew_join(
            stars, materialize(next_roots, "onward-roots"), "root", "left"
        )
        edges = joined.select("node", F.coalesce("onward", "root").alias("root"))


def _merge_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        stars = compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch(list(stars), ["node", "root"])
