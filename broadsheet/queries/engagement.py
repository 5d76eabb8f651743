"""Queries for engagement metrics per article and category."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.reactions import popularity_score
from broadsheet.operators import counts
from broadsheet.plans import feedback as jobs
from broadsheet.queries.shared_sql import COUNTED_CTE, FINAL_STATE_CTE
from broadsheet.sources.scratch import create_scratch_dir
from broadsheet.sources.tables import SiteTables


def reaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current like and hate counts for each article."""
    site = SiteTables(spark, data_dir)
    return counts.reaction_counts(site.user_clicks, site.news)


REACTION_COUNTS_SQL = (
    f"WITH {COUNTED_CTE} SELECT news_id, like_count, hate_count FROM counted"
)


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's stored click count plus its clicks in the feedback log."""
    site = SiteTables(spark, data_dir)
    return counts.click_counts(site.feedback, site.news)


CLICK_COUNTS_SQL = (
    f"WITH {FINAL_STATE_CTE} SELECT news_id, click_count FROM final_counters"
)


def news_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's click, like and hate counts and popularity score after applying the full feedback log."""
    site = SiteTables(spark, data_dir)
    return counts.news_stats(site.news, site.user_clicks, site.feedback).withColumn(
        "score", popularity_score()
    )


NEWS_STATS_SQL = f"WITH {FINAL_STATE_CTE} SELECT *, (click_count + like_count) / 2 AS score FROM final_counters"


def reconcile_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stale like counts in a copy of the article table, and return the corrections."""
    site = SiteTables(spark, data_dir)
    return jobs.reconcile_like_counts(
        site.news, site.user_clicks, create_scratch_dir(spark, "likes")
    ).read("like_repairs")


RECONCILE_LIKE_COUNTS_SQL = f"""WITH {COUNTED_CTE}
SELECT news_id, n.like_count AS old_like_count, c.like_count
FROM news n JOIN counted c USING (news_id) WHERE n.like_count IS DISTINCT FROM c.like_count"""


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of articles, clicks, likes, hates and distinct readers per category."""
    site = SiteTables(spark, data_dir)
    return counts.category_engagement(site.news, site.user_clicks)


CATEGORY_ENGAGEMENT_SQL = f"""WITH {COUNTED_CTE}
SELECT category, count(*) AS articles, coalesce(sum(click_count), 0)::BIGINT AS click_count,
    sum(like_count)::BIGINT AS like_count, sum(hate_count)::BIGINT AS hate_count,
    (SELECT count(DISTINCT user_id) FROM user_clicks JOIN news n USING (news_id)
     WHERE n.category IS NOT DISTINCT FROM c.category) AS readers
FROM counted c GROUP BY category"""


def distinct_readers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct users who clicked each article."""
    site = SiteTables(spark, data_dir)
    return counts.estimate_distinct_readers(site.feedback, site.news)
