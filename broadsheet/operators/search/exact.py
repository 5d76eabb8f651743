"""Exact search that prunes items whose norm is too small to reach the top k.

A dot product is at most the product of the two norms. Items are therefore bucketed into cells by norm; each query is
scored first against the largest-norm items, and then only against cells that could still reach its k-th score (the
length bound of Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). On trained factor vectors this prunes up to half of the
pairs. Unit vectors all fall into one cell, so exact cosine search scores every query block against every item block;
use approximate search for large catalogues.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import norm
from broadsheet.operators.search.tiles import (
    SCORE_DECIMALS,
    MatchCriteria,
    merge_top_k,
    score_tiles,
)
from broadsheet.sources.scratch import materialize

# The first pass takes whole cells in descending norm order until it has at least this many items.
FIRST_PASS_ITEMS = 8_192

_CELLS_PER_DOUBLING = 8
_OUTERMOST_CELL = 256


def exact_scores(
    queries: DataFrame, items: DataFrame, wanted: MatchCriteria
) -> DataFrame:
    """Return scored pairs guaranteed to include every query's top matches. `items` must have their norm in `length`."""
    norm_bucket = F.coalesce(
        F.round(F.log2("length") * _CELLS_PER_DOUBLING), F.lit(-_OUTERMOST_CELL)
    )
    cell = F.greatest(
        F.least(norm_bucket, F.lit(_OUTERMOST_CELL)), F.lit(-_OUTERMOST_CELL)
    ).cast("int")
    items = items.withColumn("cell", cell)
    cell_stats = items.groupBy("cell").agg(
        F.count("*").alias("members"), F.max("length").alias("longest")
    )
    cells = sorted(
        (
            row
            for row in cell_stats.collect()
            if row.longest or not wanted.positive_only
        ),
        reverse=True,
    )
    num_first_pass_cells = 1 + sum(
        total < FIRST_PASS_ITEMS for total in accumulate(row.members for row in cells)
    )
    first_pass_cells = cells[:num_first_pass_cells]
    remaining_cells = cells[num_first_pass_cells:]

    first_pass_cell_ids = F.lit([row.cell for row in first_pass_cells]).cast(
        "array<int>"
    )
    first_pass_scores = score_tiles(
        queries.withColumn("cells", first_pass_cell_ids), items, wanted
    )
    if not remaining_cells:
        return first_pass_scores

    top_k = materialize(merge_top_k(first_pass_scores, wanted.k), "first-pass")
    threshold = F.col("rounded") - 10.0**-SCORE_DECIMALS
    query_thresholds = top_k.filter(F.col("rank") == wanted.k).select(
        "query_id", threshold.alias("bar")
    )
    max_norms = F.lit([row.longest for row in remaining_cells])
    candidate_cells = F.filter(
        F.lit([row.cell for row in remaining_cells]),
        lambda _, index: F.isnull("bar")
        | (max_norms[index] * F.col("length") >= F.col("bar")),
    )
    second_pass_queries = (
        queries.join(query_thresholds, "query_id", "left")
        .withColumn("length", norm("vector"))
        .select("query_id", "vector", "bar", candidate_cells.alias("cells"))
        .filter(F.size("cells") > 0)
    )
    return top_k.drop("rank").unionByName(
        score_tiles(materialize(second_pass_queries, "second-pass"), items, wanted)
    )
