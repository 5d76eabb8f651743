"""Queries for article lookups, display cards and detail pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import cards
from broadsheet.operators.counts import COUNTER_COLUMNS
from broadsheet.plans import serving
from broadsheet.queries.shared_sql import COUNTED_CTE
from broadsheet.sources.scratch import create_scratch_dir
from broadsheet.sources.tables import SiteTables


def lookup_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that have at least one detail request."""
    site = SiteTables(spark, data_dir)
    return cards.project_news(
        cards.lookup_news(site.news, site.detail_requests), "category", "content"
    )


LOOKUP_NEWS_SQL = "SELECT news_id, category, content FROM news SEMI JOIN detail_requests USING (news_id)"


def display_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article with a title, a snippet and non-null counts."""
    site = SiteTables(spark, data_dir)
    cards_df = cards.display_defaults(cards.article_cards(site.news, site.user_clicks))
    return cards_df.select("news_id", "title", "snippet", *COUNTER_COLUMNS)


DISPLAY_CARDS_SQL = f"""WITH {COUNTED_CTE}
SELECT news_id, category AS title,
    CASE WHEN length(content) > 100 THEN left(content, 100) || '...' ELSE coalesce(content, '') END AS snippet,
    coalesce(click_count, 0) AS click_count, like_count, hate_count
FROM counted"""


def news_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated detail requests with the article, its counts and the requesting user's reaction."""
    site = SiteTables(spark, data_dir)
    return cards.news_detail(
        site.detail_requests,
        cards.article_cards(site.news, site.user_clicks),
        site.user_clicks,
    )


NEWS_DETAIL_SQL = f"""WITH {COUNTED_CTE}
SELECT request_id, user_id, news_id, n.news_id IS NOT NULL AS found,
    category, content, click_count, like_count, hate_count,
    CASE WHEN n.news_id IS NOT NULL THEN (react IS NOT DISTINCT FROM 'like')::INT END AS liked,
    CASE WHEN n.news_id IS NOT NULL THEN (react IS NOT DISTINCT FROM 'hate')::INT END AS hated
FROM (SELECT DISTINCT * FROM detail_requests)
    LEFT JOIN counted n USING (news_id) LEFT JOIN user_clicks USING (user_id, news_id)"""


def export_cards_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the requested cards as JSON and read them back, both as JSON strings and as parsed columns."""
    site = SiteTables(spark, data_dir)
    target = create_scratch_dir(spark, "cards")
    snapshot = serving.export_cards_json(
        site.detail_requests, site.news, site.user_clicks, target
    )
    return snapshot.read("viewer_cards").select(
        "user_id",
        "card.news_id",
        F.to_json("card", {"ignoreNullFields": "false"}).alias("card"),
        *(f"card.{name}" for name in cards.CARD_FIELDS if name != "news_id"),
    )
