"""Flat and nested representations of recommendations.

*Candidates* are flat rows: `user_id`, `news_id`, `score`, `rank`. *Lists* have one row per user, with the same
values in the `recommendations` array, ordered by rank. A list is bounded by the recommender's top-N limit, so it is
safe to store in one row, and it is shuffled once per user rather than once per article.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.schemas import USER_NEWS_KEY

LIST_TYPE = "array<struct<news_id: bigint, score: double, rank: int>>"


def empty_article_ids() -> Column:
    return F.array().cast("array<bigint>")


def nest_recommendations(
    candidates: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Collect candidates into one list per user. Any of `users` with no candidates gets an empty list."""
    ranked = F.sort_array(
        F.collect_list(
            F.struct("rank", F.struct("news_id", "score", "rank").alias("entry"))
        )
    )
    lists = candidates.groupBy("user_id").agg(ranked["entry"].alias("recommendations"))
    if users is None:
        return lists
    all_users = users.select("user_id").join(lists, "user_id", "left")
    return all_users.withColumn(
        "recommendations", F.coalesce("recommendations", F.array().cast(LIST_TYPE))
    )


def flatten_recommendations(lists: DataFrame) -> DataFrame:
    """Explode lists into candidate rows, keeping their scores and ranks."""
    return lists.select("user_id", F.inline("recommendations"))


def articles_by_list(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join the named lists on `user_id`, with each list's article ids as a non-null array column."""
    id_lists = [
        df.select("user_id", F.col("recommendations.news_id").alias(name))
        for name, df in lists.items()
    ]
    joined = reduce(lambda left, right: left.join(right, "user_id", "full"), id_lists)
    return joined.withColumns(
        {name: F.coalesce(name, empty_article_ids()) for name in lists}
    )


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop candidates the user has already seen. They are not replaced, so ranks may have gaps."""
    return candidates.join(seen.select(*USER_NEWS_KEY), USER_NEWS_KEY, "left_anti")
