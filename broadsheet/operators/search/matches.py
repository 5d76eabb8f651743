"""Entry points for top-k vector search, including deduplication of queries and items.

Heavy duplication, such as a boilerplate notice in a third of all articles or one vector shared by a third of all
users, would make any index quadratic. Duplicate items tie and ties go to the lower ID, so only the first few can ever
be selected, and identical queries share one result. Neither optimization changes the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import fingerprint, norm
from broadsheet.operators.ordering import top_per_group
from broadsheet.operators.running import with_running_totals
from broadsheet.operators.search.approximate import approximate_scores
from broadsheet.operators.search.exact import exact_scores
from broadsheet.operators.search.examples import example_scores
from broadsheet.operators.search.mutual import mutual_scores
from broadsheet.operators.search.tiles import MatchCriteria, merge_top_k
from broadsheet.operators.skew import skew_join
from broadsheet.session import run_concurrently
from broadsheet.sources.scratch import materialize
from broadsheet.sources.sizing import prefilter_by_keys

# Duplicates of an item retained beyond the first k, to replace any that a query excludes.
SPARE_COPIES = 100


def top_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    positive_only: bool = False,
    excluded: DataFrame | None = None,
    quality: float | None = None,
) -> DataFrame:
    """Return each query's top `k` items by dot product as `query_id`, `item_id`, `score`, `rank`.

    `queries` has a unique `query_id` and `items` a unique `item_id`; both have a `vector` struct of the same size.
    Matches are ranked by score rounded to six decimals, then by lower item ID. `positive_only` drops scores that are
    not above 0 at that precision. `excluded` lists (`query_id`, `item_id`) pairs to skip before taking the top k.

    The search is exact unless `quality` is set. In that case scores are still exact, but only the most promising
    items are scored, targeting that fraction (such as 0.95) of the sum of positive scores in the exact results.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if quality is not None and not 0 < quality <= 1:
        raise ValueError(f"quality must lie in (0, 1], got {quality}")
    wanted = MatchCriteria(k, positive_only, excluded)
    queries = queries.select("query_id", "vector")
    items = items.select(
        "item_id",
        "vector",
        norm("vector").alias("length"),
        fingerprint("vector").alias("original"),
    )
    search_fn = _search_deduplicated_queries if excluded is None else _search
    return search_fn(queries, items, wanted, quality).select(
        "query_id", "item_id", "score", "rank"
    )


def mutual_matches(items: DataFrame, k: int) -> DataFrame:
    """Return the exact, positive `top_matches` of unit or zero vectors against themselves, at half the cost.

    Self-matches are included and ranked like any other match.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    fingerprinted = items.select(
        "item_id", "vector", fingerprint("vector").alias("original")
    )
    duplicate_groups = top_per_group(
        fingerprinted, ["original"], ["item_id"], k
    ).groupBy(F.col("original").alias("query_id"))
    distinct_items = duplicate_groups.agg(
        F.first("vector").alias("vector"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
    )
    matches = merge_top_k(
        mutual_scores(materialize(distinct_items, "items"), k), k
    ).withColumnRenamed("query_id", "original")
    queries = fingerprinted.select(F.col("item_id").alias("query_id"), "original")
    return skew_join(queries, matches, "original").select(
        "query_id", "item_id", "score", "rank"
    )


def matches_by_example(
    queries: DataFrame, pairs: DataFrame, items: DataFrame, k: int
) -> DataFrame:
    """Return the exact, positive `top_matches` by mean cosine similarity to each query's example items.

    No per-query vector is stored: `queries` has only the integer `query_id`. All `pairs` (`query_id`, `item_id`) are
    excluded from the results, and those with `example` set to true define the query. Item vectors need not be
    normalized. Tasks must be able to read the scratch directory; see `stored.readable_in_tasks`.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    query_id = F.col("query_id").cast("long")
    item_id = F.col("item_id").try_cast(items.schema["item_id"].dataType)
    queries = queries.select(query_id)
    pairs = pairs.select(query_id, item_id.alias("item_id"), "example")
    fingerprints = materialize(
        items.select("item_id", fingerprint("vector").alias("original")), "originals"
    )
    retained_items = _prune_duplicate_items(
        fingerprints, MatchCriteria(k, True, pairs.drop("example"))
    )
    redundant_items = fingerprints.join(retained_items, "item_id", "left_anti").select(
        "item_id", F.lit(True).alias("needless")
    )
    flagged_items = items.join(
        materialize(redundant_items.distinct(), "needless-copies"), "item_id", "left"
    )
    is_nonzero = F.coalesce(
        (F.array_max("vector.values") > 0) | (F.array_min("vector.values") < 0),
        F.lit(False),
    )
    items = flagged_items.select(
        "item_id", "vector", (F.isnull("needless") & is_nonzero).alias("eligible")
    )
    scores = example_scores(queries, prefilter_by_keys(pairs, queries), items, k)
    return merge_top_k(scores, k).select("query_id", "item_id", "score", "rank")


def _search_deduplicated_queries(
    queries: DataFrame, items: DataFrame, wanted: MatchCriteria, quality: float | None
) -> DataFrame:
    fingerprinted = queries.withColumn("original", fingerprint("vector"))
    distinct_queries = fingerprinted.select(
        F.col("original").alias("query_id"), "vector"
    ).dropDuplicates(["query_id"])
    matches = _search(distinct_queries, items, wanted, quality).withColumnRenamed(
        "query_id", "original"
    )
    return skew_join(fingerprinted.drop("vector"), matches, "original")


def _search(
    queries: DataFrame, items: DataFrame, wanted: MatchCriteria, quality: float | None
) -> DataFrame:
    setup_jobs = [
        lambda: materialize(queries, "queries"),
        lambda: _prune_duplicate_items(items, wanted),
    ]
    materialized_queries, eligible_items = run_concurrently(
        items.sparkSession, setup_jobs
    )
    if quality is None or eligible_items.isEmpty():
        return merge_top_k(
            exact_scores(materialized_queries, eligible_items, wanted), wanted.k
        )
    return merge_top_k(
        approximate_scores(materialized_queries, eligible_items, wanted, quality),
        wanted.k,
    )


def _prune_duplicate_items(items: DataFrame, wanted: MatchCriteria) -> DataFrame:
    """Drop duplicate items that can never be selected because every query has k eligible duplicates with lower IDs."""
    limit = wanted.k if wanted.excluded is None else wanted.k + SPARE_COPIES
    retained_items = materialize(
        top_per_group(items, ["original"], ["item_id"], limit), "items"
    )
    capped_groups = retained_items.filter(F.col("rank") == limit).select("original")
    if wanted.excluded is None or capped_groups.isEmpty():
        return retained_items
    capped_items = retained_items.join(capped_groups, "original", "left_semi").select(
        "item_id", "original"
    )
    exclusion_counts = (
        skew_join(wanted.excluded, capped_items, "item_id")
        .groupBy("query_id", "original")
        .count()
    )
    exhausted_groups = exclusion_counts.filter(F.col("count") > SPARE_COPIES).drop(
        "count"
    )
    if exhausted_groups.isEmpty():
        return retained_items
    extra_items = _first_non_excluded_duplicates(
        items, materialize(exhausted_groups, "short"), wanted
    ).filter(F.col("place") > limit)
    return materialize(
        retained_items.drop("rank").unionByName(
            items.join(extra_items, "item_id", "left_semi")
        ),
        "items",
    )


def _first_non_excluded_duplicates(
    items: DataFrame, exhausted_groups: DataFrame, wanted: MatchCriteria
) -> DataFrame:
    """Find the first k non-excluded duplicates for the rare query, such as a crawler, that exhausts an item's spares.

    Each such duplicate is either among the first k overall or at most k positions after an excluded one.
    """
    group_keys = ["query_id", "original"]
    duplicates = skew_join(
        items, exhausted_groups.select("original").distinct(), "original", "left_semi"
    )
    increments = materialize(
        duplicates.select("item_id", "original", F.lit(1).alias("place")), "copies"
    )
    positions = materialize(
        with_running_totals(increments, ["original"], ["item_id"], ["place"]), "places"
    )
    exclusions = skew_join(
        wanted.excluded,
        exhausted_groups.select("query_id").distinct(),
        "query_id",
        "left_semi",
    )
    excluded_positions = materialize(
        skew_join(exclusions, positions, "item_id", like=wanted.excluded).select(
            *group_keys, "place"
        ),
        "taken",
    )
    next_positions = excluded_positions.withColumn(
        "place", F.explode(F.sequence(F.col("place") + 1, F.col("place") + wanted.k))
    )
    allowed_positions = top_per_group(
        next_positions.subtract(excluded_positions), group_keys, ["place"], wanted.k
    )
    return positions.join(
        allowed_positions.select("original", "place").distinct(),
        ["original", "place"],
        "left_semi",
    )
