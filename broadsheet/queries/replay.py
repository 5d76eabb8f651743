"""Queries that replay the event log to reconstruct point-in-time and end-of-day site state."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import daily, replay
from broadsheet.operators.attribution import attribute_clicks, popular_impressions
from broadsheet.operators.counts import initial_counters
from broadsheet.operators.feedback import deduplicate_events, filter_well_formed
from broadsheet.plans.feedback import backfill_daily_stats
from broadsheet.queries.shared_sql import ACCEPTED_CTE, AFTER_CALL_CTE
from broadsheet.sources.scratch import materialize, create_scratch_dir
from broadsheet.sources.tables import SiteTables


def click_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article's running click count after each click event."""
    site = SiteTables(spark, data_dir)
    return replay.click_responses(site.feedback, site.news)


CLICK_RESPONSES_SQL = f"""WITH {AFTER_CALL_CTE}
SELECT event_id, news_id, click_count FROM after_call WHERE action = 'click'"""


def reaction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article's running like and hate counts after each like or hate event."""
    site = SiteTables(spark, data_dir)
    return replay.reaction_responses(site.feedback, site.news, site.user_clicks)


REACTION_RESPONSES_SQL = f"""WITH {AFTER_CALL_CTE}
SELECT event_id, news_id, like_count, hate_count FROM after_call WHERE action <> 'click'"""


def news_detail_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article's counts and the user's reaction flags as of each detail request's timestamp."""
    site = SiteTables(spark, data_dir)
    return replay.news_detail_as_of(
        site.detail_requests, site.feedback, site.news, site.user_clicks
    )


NEWS_DETAIL_AS_OF_SQL = f"""WITH {AFTER_CALL_CTE},
moments AS (SELECT * FROM after_call QUALIFY event_id = max(event_id) OVER (PARTITION BY news_id, ts)),
own AS (
    SELECT user_id, news_id, ts, arg_max(action, event_id) AS opinion
    FROM accepted WHERE action <> 'click' GROUP BY ALL)
SELECT request_id, r.user_id, r.news_id, coalesce(m.click_count, n.click_count, 0) AS click_count,
    coalesce(m.like_count, n.like_count) AS like_count, coalesce(m.hate_count, n.hate_count) AS hate_count,
    (coalesce(opinion, react, '') = 'like')::INT AS liked, (coalesce(opinion, react, '') = 'hate')::INT AS hated
FROM (SELECT DISTINCT * FROM detail_requests) r
    JOIN counted n ON n.news_id = r.news_id
    ASOF LEFT JOIN moments m ON m.news_id = r.news_id AND m.ts <= r.ts
    ASOF LEFT JOIN own o ON o.user_id = r.user_id AND o.news_id = r.news_id AND o.ts <= r.ts
    LEFT JOIN user_clicks c ON c.user_id = r.user_id AND c.news_id = r.news_id"""


def reaction_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reaction state change per user and article, with its validity interval (SCD Type 2)."""
    site = SiteTables(spark, data_dir)
    return replay.reaction_state_history(site.feedback, site.news, site.user_clicks)


REACTION_STATE_HISTORY_SQL = f"""WITH {ACCEPTED_CTE},
states AS (
    SELECT a.*, react, c.user_id IS NULL AS is_new,
        coalesce(last_value(nullif(action, 'click') IGNORE NULLS) OVER calls,
                 CASE WHEN c.user_id IS NULL OR react = 'none' THEN 'click' ELSE react END) AS new_react
    FROM accepted a LEFT JOIN user_clicks c USING (user_id, news_id)
    WINDOW calls AS (PARTITION BY user_id, news_id ORDER BY ts, event_id)),
changes AS (
    SELECT *, CASE WHEN row_number() OVER steps = 1 THEN react ELSE lag(new_react) OVER steps END AS old_react
    FROM states WINDOW steps AS (PARTITION BY user_id, news_id ORDER BY ts, event_id)
    QUALIFY old_react IS DISTINCT FROM new_react)
SELECT event_id, user_id, news_id, old_react, new_react, ts AS valid_from,
    lead(ts) OVER (PARTITION BY user_id, news_id ORDER BY ts, event_id) AS valid_to
FROM changes"""


def daily_news_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each article's end-of-day counters for every day on which it received feedback."""
    site = SiteTables(spark, data_dir)
    snapshot = backfill_daily_stats(
        site.feedback, site.news, site.user_clicks, create_scratch_dir(spark, "daily")
    )
    return snapshot.read("daily_news_stats")


_DAY_ENDS_CTE = f"""{AFTER_CALL_CTE},
day_ends AS (
    SELECT news_id, ts::DATE AS day, count(*) FILTER (action = 'click') AS day_clicks, max(click_count) AS click_count,
        last(like_count ORDER BY ts, event_id) AS like_count, last(hate_count ORDER BY ts, event_id) AS hate_count
    FROM after_call GROUP BY ALL)"""

DAILY_NEWS_STATS_SQL = f"WITH {_DAY_ENDS_CTE} SELECT * FROM day_ends"


def daily_top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular articles as of the end of each day."""
    site = SiteTables(spark, data_dir)
    daily_stats = daily.daily_news_stats(
        deduplicate_events(filter_well_formed(site.feedback)),
        site.news,
        site.user_clicks,
    )
    return daily.daily_top_popular(
        daily_stats, initial_counters(site.news, site.user_clicks)
    )


DAILY_TOP_POPULAR_SQL = f"""WITH {_DAY_ENDS_CTE},
calendar AS (SELECT *, unnest((SELECT list(DISTINCT day) FROM day_ends)) AS day FROM counted),
scored AS (
    SELECT c.day, c.news_id,
        coalesce(e.click_count + e.like_count, coalesce(c.click_count, 0) + c.like_count) / 2 AS score
    FROM calendar c ASOF LEFT JOIN day_ends e ON e.news_id = c.news_id AND e.day <= c.day)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, news_id)::INT AS rank
FROM scored QUALIFY rank <= 50"""


def attribute_feed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the popularity feed's impressions as of each request and attribute later clicks to them."""
    site = SiteTables(spark, data_dir)
    impressions = popular_impressions(
        site.feed_requests, site.feedback, site.news, site.user_clicks
    )
    return attribute_clicks(
        materialize(impressions, "impressions"), site.feedback
    ).drop("ts")


ATTRIBUTE_FEED_CLICKS_SQL = f"""WITH {AFTER_CALL_CTE},
moments AS (SELECT * FROM after_call QUALIFY event_id = max(event_id) OVER (PARTITION BY news_id, ts)),
asked AS (
    SELECT DISTINCT request_id, ts, user_id, coalesce(page, '1')::DOUBLE AS page FROM feed_requests
    WHERE user_id IS NOT NULL AND regexp_full_match(coalesce(page, '1'), '0*[1-9][0-9]*')),
listed AS (
    SELECT request_id, r.ts, r.user_id, page, r.news_id,
        coalesce(m.click_count + m.like_count, coalesce(r.click_count, 0) + r.like_count) / 2 AS score
    FROM (SELECT asked.*, news_id, click_count, like_count FROM asked, counted) r
        ASOF LEFT JOIN moments m ON m.news_id = r.news_id AND m.ts <= r.ts
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, r.news_id) <= 50),
shown AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, l.news_id)::INT AS position
    FROM listed l ANTI JOIN user_clicks USING (user_id, news_id)
        ANTI JOIN accepted a ON a.user_id = l.user_id AND a.news_id = l.news_id AND a.ts <= l.ts
    QUALIFY (position + 5) // 6 = page),
credited AS (
    SELECT event_id, news_id, last(request_id ORDER BY s.ts, request_id) AS request_id
    FROM accepted a JOIN shown s USING (user_id, news_id) WHERE action = 'click' AND s.ts < a.ts GROUP BY ALL)
SELECT request_id, position, user_id, news_id, score, count(event_id) AS clicks
FROM shown LEFT JOIN credited USING (request_id, news_id) GROUP BY ALL"""
