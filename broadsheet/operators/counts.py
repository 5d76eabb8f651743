"""Click, like and hate counts per article and category.

Like and hate counts are always derived from users' current reactions. The site never updates the `like_count` stored
on an article, so it is only read here in order to repair it. Every count is aggregated to one row per article before
the join with the article table, so hot articles do not skew that join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import fill_nulls_with_zero
from broadsheet.functions.reactions import HATE, LIKE, OPINIONS, state_count_delta
from broadsheet.operators.feedback import apply_reactions, is_click, filter_well_formed
from broadsheet.operators.skew import skew_join

COUNTER_COLUMNS = ["click_count", "like_count", "hate_count"]

# The theta sketch retains 2**13 hashes: exact up to that many readers, with about 1.1% relative error above it.
SKETCH_PRECISION = 13


def with_reaction_counts(news: DataFrame, reactions: DataFrame) -> DataFrame:
    """Set each article's `like_count` and `hate_count` to the number of users who currently have that reaction."""
    counts = (
        reactions.filter(F.col("react").isin(*OPINIONS))
        .groupBy("news_id")
        .agg(
            *(
                F.count_if(F.col("react") == opinion).alias(f"{opinion}_count")
                for opinion in OPINIONS
            )
        )
    )
    articles = news.drop("like_count", "hate_count")
    return articles.join(counts, "news_id", "left").select(
        *articles.columns, *fill_nulls_with_zero("like_count", "hate_count")
    )


def reaction_counts(reactions: DataFrame, news: DataFrame) -> DataFrame:
    """Return `news_id`, `like_count` and `hate_count` for every article."""
    return with_reaction_counts(news.select("news_id"), reactions)


def click_counts(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Add logged clicks to each article's stored `click_count`. Repeat visits count; duplicate events do not."""
    clicks = (
        filter_well_formed(feedback)
        .filter(is_click())
        .select("news_id", "event_id")
        .distinct()
        .groupBy("news_id")
        .count()
    )
    stored_clicks, logged_clicks = fill_nulls_with_zero("click_count", "count")
    return news.join(clicks, "news_id", "left").select(
        "news_id", (stored_clicks + logged_clicks).alias("click_count")
    )


def news_stats(news: DataFrame, reactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return `news_id` and the three counters for every article after applying the full feedback log."""
    opinions = apply_reactions(
        reactions.filter(F.col("react").isin(*OPINIONS)), filter_well_formed(feedback)
    )
    return with_reaction_counts(click_counts(feedback, news), opinions)


def initial_counters(news: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return `news_id` and the three non-null counters for every article before any logged event is applied."""
    return with_reaction_counts(
        news.select("news_id", *fill_nulls_with_zero("click_count")), reactions
    )


def apply_counter_changes(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated counters for the articles affected by `reaction_changes`.

    A changed opinion decrements one counter and increments the other.
    """
    deltas = changes.groupBy("news_id").agg(
        F.sum("clicks").alias("click_count_step"),
        F.sum(state_count_delta("old_react", "react", LIKE)).alias("like_count_step"),
        F.sum(state_count_delta("old_react", "react", HATE)).alias("hate_count_step"),
    )
    updated_cols = [
        (F.col(name) + F.col(f"{name}_step")).alias(name) for name in COUNTER_COLUMNS
    ]
    return counters.join(deltas, "news_id").select("news_id", *updated_cols)


def find_stale_like_counts(news: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return `news_id`, `old_like_count` and `like_count` for articles whose stored like count is null or wrong."""
    recounted = with_reaction_counts(
        news.select("news_id", F.col("like_count").alias("old_like_count")), reactions
    )
    return recounted.filter(
        ~F.col("old_like_count").eqNullSafe(F.col("like_count"))
    ).drop("hate_count")


def category_engagement(news: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count articles, clicks, likes, hates and exact distinct readers per category, including the null category."""
    per_article = news.select("category", F.lit(1).alias("articles"), "click_count")
    per_reader = (
        skew_join(reactions, news.select("news_id", "category"), "news_id")
        .groupBy("category", "user_id")
        .agg(
            *(
                F.count_if(F.col("react") == opinion).alias(f"{opinion}_count")
                for opinion in OPINIONS
            )
        )
        .withColumn("readers", F.lit(1))
    )
    metric_cols = ["articles", *COUNTER_COLUMNS, "readers"]
    return (
        per_article.unionByName(per_reader, allowMissingColumns=True)
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .select("category", *fill_nulls_with_zero(*metric_cols))
    )


def estimate_distinct_readers(
    feedback: DataFrame, news: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate the number of distinct users who clicked each article, as `readers`.

    A theta sketch depends only on the set of users, so duplicates and row order do not affect the estimate.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", precision))
    readers = (
        filter_well_formed(feedback)
        .filter(is_click())
        .groupBy("news_id")
        .agg(estimate.alias("readers"))
    )
    return news.join(readers, "news_id", "left").select(
        "news_id", *fill_nulls_with_zero("readers")
    )
