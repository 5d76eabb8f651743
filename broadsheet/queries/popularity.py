"""Queries for popularity rankings and popularity-based feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import popularity
from broadsheet.operators.counts import (
    COUNTER_COLUMNS,
    news_stats,
    with_reaction_counts,
)
from broadsheet.operators.evaluation import hits_per_user, new_likes
from broadsheet.operators.feed import merge_candidates, paginate, get_requested_pages
from broadsheet.operators.feedback import filter_well_formed
from broadsheet.operators.history import get_distinct_users, seen_items
from broadsheet.plans.recommend import publish_popular
from broadsheet.queries.shared_sql import (
    COUNTED_CTE,
    FINAL_STATE_CTE,
    popular,
    unseen_popular,
)
from broadsheet.sources.scratch import materialize, create_scratch_dir
from broadsheet.sources.tables import SiteTables


def top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most popular articles, ranked by stored clicks and current likes."""
    site = SiteTables(spark, data_dir)
    stats = with_reaction_counts(site.news, site.user_clicks).select(
        "news_id", "click_count", "like_count"
    )
    return popularity.top_popular(stats)


TOP_POPULAR_SQL = f"""WITH {COUNTED_CTE}, {popular("counted")}
SELECT news_id, click_count, like_count, score, rank FROM popular"""


def top_popular_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most popular articles in each category."""
    site = SiteTables(spark, data_dir)
    return popularity.top_popular_by_category(
        with_reaction_counts(site.news, site.user_clicks)
    )


TOP_POPULAR_BY_CATEGORY_SQL = f"""WITH {COUNTED_CTE}
SELECT news_id, category, (click_count + like_count) / 2 AS score,
    row_number() OVER (PARTITION BY category ORDER BY click_count + like_count DESC NULLS LAST, news_id)::INT AS rank
FROM counted QUALIFY rank <= 50"""


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unseen articles among the 50 most popular, ranked by the stored counters."""
    site = SiteTables(spark, data_dir)
    snapshot = publish_popular(
        site.users, site.news, site.user_clicks, create_scratch_dir(spark, "popular")
    )
    return snapshot.read("popular_recommendations")


RECOMMEND_POPULAR_SQL = f"""WITH {unseen_popular("news", "users", "user_clicks")}
SELECT user_id, news_id, score, rank FROM unseen_popular"""


def popular_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first six unseen popular articles with updated counts, after applying all logged feedback."""
    site = SiteTables(spark, data_dir)
    stats = news_stats(site.news, site.user_clicks, site.feedback)
    top_articles = materialize(
        popularity.top_popular(stats).join(
            site.news.select("news_id", "category"), "news_id"
        ),
        "top",
    )
    recommendations = popularity.popular_lists(
        site.users,
        top_articles,
        seen_items(site.user_clicks, filter_well_formed(site.feedback)),
    )
    page = paginate(merge_candidates(popular=recommendations), page=1)
    # The popular list has at most 50 rows, so it is safe to broadcast.
    return page.join(F.broadcast(top_articles), "news_id").select(
        "user_id", "position", "news_id", "category", *COUNTER_COLUMNS
    )


POPULAR_FIRST_PAGE_SQL = f"""WITH {FINAL_STATE_CTE}, {unseen_popular("final_counters", "users", "final_state")}
SELECT user_id, position, news_id, category, p.click_count, p.like_count, hate_count
FROM unseen_popular p JOIN news USING (news_id) WHERE position <= 6"""


def paginate_feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed requests with their status and the requested page of the user's popularity feed."""
    site = SiteTables(spark, data_dir)
    recommendations = popularity.popular_lists(
        get_distinct_users(site.feed_requests), site.news, site.user_clicks
    )
    pages = get_requested_pages(
        site.feed_requests, merge_candidates(popular=recommendations)
    )
    return pages.select("request_id", "user_id", "status", "news_ids")


PAGINATE_FEED_REQUESTS_SQL = f"""WITH {unseen_popular("news", "feed_requests", "user_clicks")},
asked AS (
    SELECT DISTINCT request_id, user_id,
        CASE WHEN page IS NULL THEN 1 WHEN regexp_full_match(page, '[0-9]+') THEN nullif(page::DOUBLE, 0) END AS page
    FROM feed_requests),
answered AS (
    SELECT request_id, a.user_id, page, list(news_id ORDER BY position) FILTER (news_id IS NOT NULL) AS found
    FROM asked a LEFT JOIN unseen_popular p ON p.user_id = a.user_id AND (position + 5) // 6 = page GROUP BY ALL)
SELECT request_id, user_id,
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN page IS NULL THEN 'bad_page' WHEN found IS NOT NULL THEN 'ok'
         WHEN page = 1 THEN 'no_news' ELSE 'no_more' END AS status,
    CASE WHEN user_id IS NOT NULL AND page IS NOT NULL THEN coalesce(found, []) END AS news_ids
FROM answered"""


def evaluate_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user precision and recall of the popular recommendations against subsequent likes."""
    site = SiteTables(spark, data_dir)
    recommendations = popularity.popular_lists(site.users, site.news, site.user_clicks)
    return hits_per_user(
        recommendations, new_likes(site.feedback, site.news, site.user_clicks)
    )


EVALUATE_POPULAR_SQL = f"""WITH {FINAL_STATE_CTE}, {unseen_popular("news", "users", "user_clicks")},
liked AS (SELECT * FROM final_state ANTI JOIN user_clicks USING (user_id, news_id) WHERE react = 'like'),
tallied AS (
    SELECT user_id, (SELECT count(*) FROM unseen_popular p WHERE p.user_id = u.user_id) AS recommended,
        (SELECT count(*) FROM liked l WHERE l.user_id = u.user_id) AS new_likes,
        (SELECT count(*) FROM liked l JOIN unseen_popular USING (user_id, news_id) WHERE l.user_id = u.user_id) AS hits
    FROM users u)
SELECT *, hits / nullif(recommended, 0) AS hit_precision, hits / nullif(new_likes, 0) AS hit_recall FROM tallied"""
