"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree with calibrated recall.

Input tables have `vec_id` and `embedding` columns. Vectors are skipped if they are null or zero, contain a null or
non-finite component, or differ from the most common dimension among the indexed vectors. See `broadsheet.llm.tables`
for how null and duplicate ids are handled. Empty input returns no rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from broadsheet.llm.kmeans_tree import KMeansTree
from broadsheet.llm.tables import bounded_sample, deduplicate_by_id
from broadsheet.operators.ordering import top_per_group
from broadsheet.sources.scratch import materialize
from broadsheet.sources.tables import constant_table

# Approximate number of indexed vectors and queries that a task scores against each other at a time.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024

_FEWEST_BLOCK_VECTORS = 256
_WIDENING = 1.1
_ROUNDING = 1e-9
_SCORES = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall on the trial queries."""

    leaves: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and all valid vectors, stored as a table of `vec_id, embedding, leaf`."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: dict[int, int]


def build_index(
    embeddings: DataFrame,
    branching: int = 32,
    leaf_size: int = 24,
    max_sample_values: int = 2**22,
    seed: int = 0,
) -> TreeIndex:
    """Fit the tree on a sample of at most `max_sample_values` vector components, and assign every vector to a leaf.

    `leaf_size` is measured in sampled vectors. The default sample takes 32 MB; increase it to get finer-grained leaves
    on larger tables.
    """
    valid_df = _valid_embeddings(embeddings)
    dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(F.size("embedding") == dim)
    sample = bounded_sample(
        valid_df, ["vec_id"], max(max_sample_values // dim, 1), n_vectors, seed
    ).toArrow()
    tree = KMeansTree.fit(
        _units(_to_embedding_matrix(sample, dim)), branching, leaf_size, seed
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.assign(_to_embedding_matrix(batch, dim)))
            )

    assigned_df = valid_df.mapInArrow(
        assign_leaves, "vec_id long, embedding array<double>, leaf int"
    )
    vectors = materialize(assigned_df, "tree-index")
    return TreeIndex(tree, vectors, dict(vectors.groupBy("leaf").count().collect()))


def calibrate(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    confidence: float = 0.99,
    trial_queries: int = 256,
    seed: int = 0,
) -> Calibration:
    """Increase the number of leaves to probe until the queries reach the target `recall` at the given `confidence`.

    Ground truth comes from an exact search for up to `trial_queries` queries, in one pass over all vectors. Using fewer
    trials does not lower recall: it widens the margin of error, which is offset by probing more leaves.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    valid_queries = _valid_queries(index, queries)
    n_queries = valid_queries.count()
    trials = bounded_sample(
        valid_queries, ["vec_id"], trial_queries, n_queries, seed
    ).toArrow()
    required_probes = _required_probe_counts(index, trials, k)
    max_probes = len(index.tree.leaves())
    if not required_probes:
        return Calibration(max_probes, 1.0)
    margin_factor = NormalDist().inv_cdf(confidence) * math.sqrt(
        (1 - len(trials) / n_queries) / len(required_probes)
    )
    n_probes = 1
    while True:
        recalls = np.array(
            [np.mean(probe_counts <= n_probes) for probe_counts in required_probes]
        )
        std_dev = max(recalls.std(), math.sqrt(recall * (1 - recall) / k))
        if recalls.mean() - margin_factor * std_dev >= recall or n_probes == max_probes:
            return Calibration(n_probes, float(recalls.mean()))
        n_probes = min(math.ceil(n_probes * _WIDENING), max_probes)


def search(index: TreeIndex, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for the `k` nearest vectors in each query's top `n_probes` leaves.

    A query probes additional leaves while it has fewer than `k` candidates, and never matches its own id. Scores are
    exact cosine similarities in double precision, with ties broken by the smaller id.

    Leaves are packed into buckets (the `shelf` column). A bucket with too many vectors, such as a leaf full of
    duplicates, or too many queries is split into blocks by hashing its vectors (`part`) and queries (`lane`). This
    bounds the size of every task, each of which returns `k` rows per query.
    """
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    dim = index.tree.centres.shape[1]
    spark = queries.sparkSession
    bucket_by_leaf, vector_block_counts = _assign_leaf_buckets(
        index, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        ):
            probes = defaultdict(list)
            for row, vector in enumerate(_to_embedding_matrix(batch, dim)):
                n_candidates = 0
                for n_probed, leaf in enumerate(tree.best_bins(vector)):
                    if n_probed >= n_probes and n_candidates > k:
                        break
                    if leaf in leaf_sizes:
                        n_candidates += leaf_sizes[leaf]
                        probes[row, bucket_by_leaf[leaf]].append(leaf)
            if probes:
                rows, buckets = zip(*probes)
                routed = batch.take(list(rows)).append_column(
                    "shelf", pa.array(buckets, pa.int32())
                )
                yield routed.append_column(
                    "leaves", pa.array(list(probes.values()), pa.list_(pa.int32()))
                )

    def score_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _find_nearest(query_block, vector_block, dim, k)

    probe_schema = "vec_id long, embedding array<double>, shelf int, leaves array<int>"
    probes_df = materialize(
        _valid_queries(index, queries).mapInArrow(route_queries, probe_schema),
        "leaf-visits",
    )
    query_counts = probes_df.groupBy("shelf").count().collect()
    block_counts = [
        (bucket, vector_block_counts[bucket], math.ceil(count / BLOCK_QUERIES))
        for bucket, count in query_counts
    ]

    def group_by_block(
        df: DataFrame, vector_block_id: Column, query_block_id: Column
    ) -> GroupedData:
        with_counts = df.join(
            F.broadcast(
                constant_table(spark, "shelf int, parts int, lanes int", block_counts)
            ),
            "shelf",
        )
        return with_counts.withColumns(
            {"part": vector_block_id, "lane": query_block_id}
        ).groupBy("shelf", "part", "lane")

    bucketed_df = index.vectors.join(
        F.broadcast(
            constant_table(spark, "leaf int, shelf int", bucket_by_leaf.items())
        ),
        "leaf",
    )
    query_groups = group_by_block(
        probes_df, _explode_block_ids("parts"), _hash_block_id("lanes")
    )
    vector_groups = group_by_block(
        bucketed_df, _hash_block_id("parts"), _explode_block_ids("lanes")
    )
    return _rank_top_k(
        query_groups.cogroup(vector_groups).applyInArrow(score_block, _SCORES), k
    )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Build an index, calibrate it and run `search`, adding `leaves_visited` and `measured_recall` to every row."""
    if k < 1:
        raise ValueError("k must be positive")
    index = build_index(embeddings)
    calibration = calibrate(index, queries, k, recall)
    return search(index, queries, k, calibration.leaves).withColumns(
        {
            "leaves_visited": F.lit(calibration.leaves),
            "measured_recall": F.lit(calibration.recall),
        }
    )


def _valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    return deduplicate_by_id(df, "vec_id", "embedding").filter(
        squared_norm.between(math.ulp(0), np.finfo(float).max)
    )


def _valid_queries(index: TreeIndex, queries: DataFrame) -> DataFrame:
    return _valid_embeddings(queries).filter(
        F.size("embedding") == index.tree.centres.shape[1]
    )


def _required_probe_counts(
    index: TreeIndex, trials: pa.Table, k: int
) -> list[np.ndarray]:
    """For each trial query with neighbours, return the number of probes needed to reach each of its true top `k`."""
    dim = index.tree.centres.shape[1]

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                yield from _find_nearest(
                    trials, batch.slice(start, BLOCK_VECTORS), dim, k
                ).to_batches()

    ground_truth = materialize(
        _rank_top_k(index.vectors.mapInArrow(exact_search, _SCORES), k),
        "true-neighbours",
    )
    true_leaves = defaultdict(list)
    for query_id, leaf in (
        index.vectors.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "leaf")
        .collect()
    ):
        true_leaves[query_id].append(leaf)
    required_probes = []
    for query_id, vector in zip(
        trials["vec_id"].to_pylist(), _to_embedding_matrix(trials, dim)
    ):
        if query_id in true_leaves:
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(index.tree.best_bins(vector), 1)
            }
            required_probes.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )
    return required_probes


def _assign_leaf_buckets(
    index: TreeIndex, n_partitions: int
) -> tuple[dict[int, int], list[int]]:
    """Pack leaves into buckets, returning each leaf's bucket and the number of vector blocks in each bucket."""
    vectors_per_partition = sum(index.leaf_sizes.values()) // n_partitions
    capacity = min(max(vectors_per_partition, _FEWEST_BLOCK_VECTORS), BLOCK_VECTORS)
    bucket_by_leaf, bucket_sizes = {}, []
    for leaf in filter(index.leaf_sizes.get, index.tree.leaves()):
        if not bucket_sizes or bucket_sizes[-1] + index.leaf_sizes[leaf] > capacity:
            bucket_sizes.append(0)
        bucket_sizes[-1] += index.leaf_sizes[leaf]
        bucket_by_leaf[leaf] = len(bucket_sizes) - 1
    return bucket_by_leaf, [math.ceil(size / capacity) for size in bucket_sizes]


def _hash_block_id(count_col: str) -> Column:
    return F.pmod(F.hash("vec_id"), F.col(count_col))


def _explode_block_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _find_nearest(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, dim: int, k: int
) -> pa.Table:
    """Return each query's `k` nearest `vectors`, restricted to its `leaves` if that column is present.

    Rounding error in a matrix product depends on position, so the product is only used to shortlist candidates. These
    are rescored row by row so that duplicate vectors get identical scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_embedding_matrix(queries, dim)
    vector_matrix = _to_embedding_matrix(vectors, dim)
    approx_scores = _approximate_cosines(
        queries, vectors, _units(query_matrix), _units(vector_matrix)
    )
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    rows, columns, scores = [], [], []
    for row in range(len(query_ids) if len(vec_ids) else 0):
        threshold = np.partition(approx_scores[row], -min(k, len(vec_ids)))[
            -min(k, len(vec_ids))
        ]
        shortlist = np.flatnonzero(approx_scores[row] > threshold - _ROUNDING)
        query = query_matrix[row]
        candidates = vector_matrix[shortlist]
        cosines = (candidates * query).sum(axis=1) / (
            np.sqrt((candidates * candidates).sum(axis=1)) * np.linalg.norm(query)
        )
        top_k = np.lexsort((vec_ids[shortlist], -cosines))[:k]
        rows += [row] * len(top_k)
        columns += shortlist[top_k].tolist()
        scores += cosines[top_k].tolist()
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[columns],
            "score": pa.array(scores, pa.float64()),
        }
    )


def _approximate_cosines(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    query_matrix: np.ndarray,
    vector_matrix: np.ndarray,
) -> np.ndarray:
    """Return the query-by-vector cosine matrix. Entries for leaves a query does not probe are skipped and left -inf."""
    if "leaves" not in queries.column_names:
        return query_matrix @ vector_matrix.T
    query_rows_by_leaf = defaultdict(list)
    for row, leaves in enumerate(queries["leaves"].to_pylist()):
        for leaf in leaves:
            query_rows_by_leaf[leaf].append(row)
    cosines = np.full((len(query_matrix), len(vector_matrix)), -np.inf)
    leaf_ids = vectors["leaf"].to_numpy()
    for leaf, rows in query_rows_by_leaf.items():
        columns = np.flatnonzero(leaf_ids == leaf)
        cosines[np.ix_(rows, columns)] = query_matrix[rows] @ vector_matrix[columns].T
    return cosines


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["embedding"]), float).reshape(-1, dim)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
