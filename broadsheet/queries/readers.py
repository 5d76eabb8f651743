"""Queries over user accounts and reading history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import history
from broadsheet.queries.shared_sql import RATING_EXPR
from broadsheet.sources.tables import SiteTables


def resolve_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate login attempts and resolve each to a user ID, marking unmatched attempts as failed."""
    site = SiteTables(spark, data_dir)
    attempts = site.login_attempts.select("request_id", "username").distinct()
    resolved = history.resolve_users(attempts, site.users, like=site.login_attempts)
    return resolved.withColumn("success", F.isnotnull("user_id"))


RESOLVE_LOGINS_SQL = """
SELECT request_id, username, min(user_id) AS user_id, count(user_id) > 0 AS success
FROM login_attempts LEFT JOIN users USING (username) GROUP BY request_id, username"""


def user_history_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading history, with article categories, of users who requested a feed."""
    site = SiteTables(spark, data_dir)
    reactions = history.user_history(
        site.user_clicks, history.get_distinct_users(site.feed_requests)
    )
    return history.with_article_category(reactions, site.news, like=site.user_clicks)


USER_HISTORY_CATEGORIES_SQL = """
SELECT user_id, news_id, react, category
FROM user_clicks JOIN news USING (news_id) SEMI JOIN feed_requests USING (user_id)"""


def user_category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seen, like and hate counts, mean rating and share of history per user and category."""
    site = SiteTables(spark, data_dir)
    return history.category_profiles(site.user_clicks, site.news)


USER_CATEGORY_PROFILES_SQL = f"""
SELECT user_id, category, count(*) AS seen, count(*) FILTER (react = 'like') AS likes,
    count(*) FILTER (react = 'hate') AS hates, avg({RATING_EXPR}) AS mean_rating,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM user_clicks JOIN news USING (news_id) GROUP BY user_id, category"""


def seen_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's seen articles, which all recommenders must exclude."""
    site = SiteTables(spark, data_dir)
    return history.seen_lists(site.users, site.user_clicks)


SEEN_LISTS_SQL = """
SELECT user_id, coalesce(list(news_id ORDER BY news_id) FILTER (news_id IS NOT NULL), []) AS seen_news,
    count(news_id) AS seen_count
FROM users LEFT JOIN user_clicks USING (user_id) GROUP BY user_id"""


def seen_list_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's seen articles in chunks of at most 1,000, which bounds row size even for crawlers."""
    return history.seen_chunks(SiteTables(spark, data_dir).user_clicks)


SEEN_LIST_CHUNKS_SQL = """
SELECT user_id, chunk, list(news_id ORDER BY news_id) AS seen_news
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY news_id) + 999) // 1000 AS chunk FROM user_clicks)
GROUP BY user_id, chunk"""


def orphan_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reactions that reference a missing user or article and would otherwise silently enter training."""
    site = SiteTables(spark, data_dir)
    return history.find_orphan_reactions(site.user_clicks, site.users, site.news)


ORPHAN_REACTIONS_SQL = """
SELECT * FROM (
    SELECT *, user_id NOT IN (SELECT user_id FROM users) AS missing_user,
        news_id NOT IN (SELECT news_id FROM news) AS missing_news
    FROM user_clicks)
WHERE missing_user OR missing_news"""
