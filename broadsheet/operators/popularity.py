"""Popularity recommender, the only one that covers cold-start users."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.reactions import popularity_score
from broadsheet.operators.lists import LIST_TYPE, flatten_recommendations
from broadsheet.operators.ordering import top_per_group

# The length of the popular list, before seen articles are removed.
POPULAR_COUNT = 50


def popularity_order() -> list[Column]:
    return [F.desc_nulls_last("score"), F.asc("news_id")]


def top_popular(stats: DataFrame, n: int = POPULAR_COUNT) -> DataFrame:
    """Return the `n` most popular rows with `score` and `rank`. Requires `news_id`, `click_count` and `like_count`."""
    top_n = (
        stats.withColumn("score", popularity_score())
        .orderBy(*popularity_order())
        .limit(n)
    )
    # The unpartitioned window is safe because the limit leaves at most n rows.
    return top_n.withColumn(
        "rank", F.row_number().over(Window.orderBy(*popularity_order()))
    )


def top_popular_by_category(stats: DataFrame, n: int = POPULAR_COUNT) -> DataFrame:
    """Return the `n` most popular articles in each `category`, treating null as its own category."""
    scored = stats.select("news_id", "category", popularity_score().alias("score"))
    return top_per_group(scored, ["category"], popularity_order(), n)


def popular_lists(
    users: DataFrame, stats: DataFrame, seen: DataFrame, n: int = POPULAR_COUNT
) -> DataFrame:
    """Return the top `n` articles for each user, minus those they have `seen`. Removed articles are not replaced.

    The top `n` articles are embedded in the query plan as a literal. This filters the scan of `seen` to those
    articles, limits each user's seen set to `n` ids, and avoids joining users with articles.
    """
    top_n = top_popular(stats.select("news_id", "click_count", "like_count"), n).select(
        "news_id", "score", "rank"
    )
    entries = sorted(
        (row.asDict() for row in top_n.collect()), key=lambda entry: entry["rank"]
    )
    seen_by_user = (
        seen.filter(F.col("news_id").isin([entry["news_id"] for entry in entries]))
        .groupBy("user_id")
        .agg(F.collect_set("news_id").alias("met"))
    )
    unseen = F.filter(
        F.from_json(F.lit(json.dumps(entries)), LIST_TYPE),
        lambda entry: F.isnull("met") | ~F.array_contains("met", entry["news_id"]),
    )
    return (
        users.select("user_id")
        .join(seen_by_user, "user_id", "left")
        .select("user_id", unseen.alias("recommendations"))
    )


def recommend_popular(
    users: DataFrame, stats: DataFrame, seen: DataFrame, n: int = POPULAR_COUNT
) -> DataFrame:
    """Flatten `popular_lists` into candidate rows. `rank` is the position in the global list, so it may have gaps."""
    return flatten_recommendations(popular_lists(users, stats, seen, n))
