"""Approximate nearest-neighbour search: cluster the items and probe only each query's nearest clusters.

Like the items, the cluster centres are stored as a table and searched in blocks, so their number is not limited.

The number of clusters to probe depends on the data, so it is measured rather than configured: a sample of trial
queries is searched exactly, and the smallest probe count that reaches the requested quality is used for all queries.
"""

import logging
import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import VECTOR_TYPE, norm
from broadsheet.operators.ordering import number_rows
from broadsheet.operators.search.kernels import QueryBlock, nearest_centres
from broadsheet.operators.search.means import mean_vectors
from broadsheet.operators.search.stored import read_blocks, readable_in_tasks
from broadsheet.operators.search.tiles import (
    SCORE_DECIMALS,
    MatchCriteria,
    merge_top_k,
    score_tiles,
)
from broadsheet.operators.skew import HotKeys
from broadsheet.sources.scratch import materialize

# The trial sample is sized so that its quality is within MARGIN of the quality over all queries, at this CONFIDENCE.
CONFIDENCE = 0.95
MARGIN = 0.02

_TRAINING_PASSES = 2
_PROBE_GROWTH = 1.4
_CENTRES_PER_BLOCK = 2_048
# Number of (query, centre) probes a task ranks per batch, regardless of how many centres each query probes.
_VISITS_PER_STEP = 2**18
# For up to this many centres per query, it is faster to screen all centres and then score the best individually.
_FEW_CENTRES = 4

log = logging.getLogger(__name__)


def approximate_scores(
    queries: DataFrame, items: DataFrame, criteria: MatchCriteria, quality: float
) -> DataFrame:
    """Return exactly scored pairs whose top positive scores sum to about `quality` of the exact search total.

    The metrics measured on the trial queries are logged and attached as column metadata; see `search_report`.
    """
    centres = _fit_centres(items)
    items = materialize(_assign_item_clusters(items, centres), "clustered")
    # Drop empty clusters so that every query has items to score.
    non_empty_centres = materialize(
        centres.join(items.select("cell").distinct(), "cell", "left_semi"), "centres"
    )
    clusters = non_empty_centres.count()
    sampled = queries.orderBy(F.xxhash64("query_id", F.lit("trial")), "query_id").limit(
        trial_sample_size(quality)
    )
    trial_queries = materialize(
        _assign_nearest_cells(
            materialize(sampled, "trial"), non_empty_centres, clusters
        ),
        "trial",
    )
    num_probes, measured_quality = _estimate_probe_count(
        trial_queries, items, criteria, clusters, quality
    )
    report = {
        "clusters": clusters,
        "clusters_visited": num_probes,
        "measured_quality": measured_quality,
    }
    log.info("approximate search: %s", report)
    scores = score_tiles(
        materialize(
            _assign_nearest_cells(queries, non_empty_centres, num_probes), "routed"
        ),
        items,
        criteria,
    )
    return scores.withMetadata("score", report)


def search_report(matches: DataFrame) -> dict:
    """Return the `clusters`, `clusters_visited` and `measured_quality` metadata of `matches`; empty for exact search."""
    return matches.schema["score"].metadata


def trial_sample_size(quality: float) -> int:
    """Return the number of trial queries needed. A value in [0, 1] with mean q has a variance of at most q (1 - q)."""
    worst_case_quality = max(quality - MARGIN, 0.5)
    return math.ceil(
        worst_case_quality
        * (1 - worst_case_quality)
        * (NormalDist().inv_cdf(CONFIDENCE) / MARGIN) ** 2
    )


def _assign_nearest_cells(
    queries: DataFrame, centres: DataFrame, num_probes: int
) -> DataFrame:
    """Add the `cells` of each query's `num_probes` nearest centres, nearest first. `centres` must be materialized."""
    if readable_in_tasks(queries.sparkSession):
        return _assign_cells_without_shuffle(
            queries.select("query_id", "vector"), centres.inputFiles(), num_probes
        )
    candidates = centres.select(
        F.col("cell").alias("item_id"), "vector", F.lit(0).alias("cell")
    )
    nearest = merge_top_k(
        score_tiles(
            queries.withColumn("cells", F.lit([0])),
            candidates,
            MatchCriteria(num_probes),
        ),
        num_probes,
    )
    ranked_cells = F.sort_array(F.collect_list(F.struct("rank", "item_id")))["item_id"]
    return queries.join(
        nearest.groupBy("query_id").agg(ranked_cells.alias("cells")), "query_id"
    )


def _assign_cells_without_shuffle(
    queries: DataFrame, centre_files: list[str], num_probes: int
) -> DataFrame:
    """Assign cells by reading the centres block by block inside each task, which avoids shuffling the queries."""

    def read_centres() -> Iterator[pa.Table]:
        for block in read_blocks(centre_files, _CENTRES_PER_BLOCK):
            yield pa.table(
                {
                    "item_id": block["cell"],
                    "vector": block["vector"],
                    "cell": pa.repeat(0, len(block)),
                }
            )

    def find_nearest_cells(vectors: pa.Array) -> pa.ListArray:
        if num_probes > _FEW_CENTRES:
            return nearest_centres(vectors, read_centres(), num_probes, SCORE_DECIMALS)
        query_ids = np.arange(len(vectors))
        query_table = pa.table(
            {
                "query_id": query_ids,
                "vector": vectors,
                "cells": pa.repeat([0], len(query_ids)),
            }
        )
        empty_pairs = pa.table(
            {"query_id": query_ids[:0], "item_id": np.zeros(0, np.int32)}
        )
        nearest = QueryBlock(
            query_table, empty_pairs, num_probes, False, SCORE_DECIMALS
        ).best(read_centres())
        offsets = np.searchsorted(
            nearest["query_id"].to_numpy(), np.arange(len(query_ids) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, nearest["item_id"].to_numpy())

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _VISITS_PER_STEP // num_probes)
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            yield chunk.append_column("cells", find_nearest_cells(chunk["vector"]))

    schema = f"query_id {dict(queries.dtypes)['query_id']}, vector {VECTOR_TYPE}, cells array<int>"
    return queries.mapInArrow(assign_cells, schema)


def _assign_item_clusters(items: DataFrame, centres: DataFrame) -> DataFrame:
    assigned = _assign_nearest_cells(
        items.select(F.col("item_id").alias("query_id"), "vector"), centres, 1
    )
    return assigned.select(
        F.col("query_id").alias("item_id"), "vector", F.col("cells")[0].alias("cell")
    )


def _fit_centres(items: DataFrame) -> DataFrame:
    """Run spherical k-means on all items and return about 2 sqrt(n) unit-length centres, each with its `cell`."""
    num_items = items.count()
    num_centres = 2 * math.isqrt(num_items)
    hash_bucket = F.pmod(F.xxhash64("item_id", F.lit("centres")), F.lit(num_items))
    sampled = items.filter(hash_bucket < 2 * num_centres + 32).select(
        hash_bucket.alias("draw"), "item_id", "vector"
    )
    centres = _normalise_centres(
        number_rows(sampled, ["draw", "item_id"], "cell", start=0).filter(
            F.col("cell") < num_centres
        )
    )
    for _ in range(_TRAINING_PASSES):
        clustered = materialize(_assign_item_clusters(items, centres), "clustered")
        centres = _normalise_centres(
            mean_vectors(clustered, "cell", HotKeys(clustered, "cell"))
        )
    return centres


def _normalise_centres(centres: DataFrame) -> DataFrame:
    with_norm = centres.withColumn(
        "length", F.coalesce(F.nullif(norm("vector"), F.lit(0.0)), F.lit(1.0))
    )
    unit_vector = F.col("vector").withField(
        "values", F.transform("vector.values", lambda value: value / F.col("length"))
    )
    return materialize(
        with_norm.select(
            F.col("cell").cast("int"), unit_vector.alias("vector"), "length"
        ),
        "centres",
    )


def _estimate_probe_count(
    trial_queries: DataFrame,
    items: DataFrame,
    criteria: MatchCriteria,
    clusters: int,
    quality: float,
) -> tuple[int, float]:
    """Return the smallest probe count that recovers `quality` of the exact trial scores, and the fraction recovered."""
    probe_order = trial_queries.select(
        "query_id", F.posexplode("cells").alias("visited_before", "cell")
    )
    num_steps = math.ceil(math.log(clusters, _PROBE_GROWTH))
    probe_counts = sorted(
        {clusters, *(math.ceil(_PROBE_GROWTH**step) for step in range(num_steps))}
    )
    reachable = (
        score_tiles(trial_queries, items, criteria, per_cell=True)
        .filter(F.col("score") > 0)
        .join(probe_order, ["query_id", "cell"])
        .withColumn("probes", F.explode(F.lit(probe_counts)))
        .filter(F.col("visited_before") < F.col("probes"))
    )
    # The top match is often the query itself, which is easy to find, so the other matches must also meet the target.
    score_sums = [
        F.sum("score"),
        F.sum(F.when(F.col("rank") > 1, F.col("score")).otherwise(0.0)),
    ]
    totals_by_probes = sorted(
        merge_top_k(reachable, criteria.k, ("query_id", "probes"))
        .groupBy("probes")
        .agg(*score_sums)
        .collect()
    )
    for num_probes, *totals in totals_by_probes:
        if all(
            total >= quality * exact_total
            for total, exact_total in zip(totals, totals_by_probes[-1][1:])
        ):
            return num_probes, totals[0] / totals_by_probes[-1][1]
    return clusters, 1.0
