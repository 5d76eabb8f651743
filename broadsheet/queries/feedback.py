"""Validate the feedback log and apply it to the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import feedback as rules
from broadsheet.operators.skew import skew_join
from broadsheet.plans import feedback as jobs
from broadsheet.queries.shared_sql import ACCEPTED_CTE, FINAL_STATE_CTE
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import create_scratch_dir
from broadsheet.sources.tables import SiteTables


def validate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feedback events with a `reject_reason`, which is null for valid events."""
    site = SiteTables(spark, data_dir)
    return rules.validate_feedback(site.feedback, site.news)


VALIDATE_FEEDBACK_SQL = """
SELECT DISTINCT *,
    CASE WHEN user_id IS NULL THEN 'no_user'
         WHEN action IS NULL OR action NOT IN ('click', 'like', 'hate') THEN 'bad_action'
         WHEN news_id NOT IN (SELECT news_id FROM news) THEN 'unknown_news' END AS reject_reason
FROM feedback"""


def rebuild_reaction_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reaction for each user-article pair from the log alone, with the event that determined it."""
    site = SiteTables(spark, data_dir)
    return rules.reaction_state(site.feedback, site.news)


REBUILD_REACTION_STATE_SQL = f"""WITH {ACCEPTED_CTE}
SELECT user_id, news_id, action AS react, ts, event_id FROM accepted
QUALIFY row_number() OVER (PARTITION BY user_id, news_id ORDER BY action = 'click', ts DESC, event_id DESC) = 1"""


def record_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged likes and hates, and return the updated reaction table."""
    site = SiteTables(spark, data_dir)
    snapshot = jobs.record_reactions(
        site.feedback,
        site.news,
        site.user_clicks,
        create_scratch_dir(spark, "reactions"),
    )
    return snapshot.read("user_clicks").select(*USER_NEWS_KEY, "react")


RECORD_REACTIONS_SQL = f"""WITH {ACCEPTED_CTE},
latest AS (
    SELECT user_id, news_id, last(action ORDER BY ts, event_id) AS opinion
    FROM accepted WHERE action <> 'click' GROUP BY ALL)
SELECT user_id, news_id, coalesce(opinion, react) AS react FROM user_clicks FULL JOIN latest USING (user_id, news_id)"""


def record_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the logged clicks; return each clicked user-article pair's reaction, click count and new article total."""
    site = SiteTables(spark, data_dir)
    snapshot = jobs.record_clicks(
        site.feedback, site.news, site.user_clicks, create_scratch_dir(spark, "clicks")
    )
    click_counts = (
        snapshot.read("calls")
        .filter(F.isnull("reject_reason"))
        .groupBy(*USER_NEWS_KEY)
        .agg(F.count("*").alias("clicks"))
    )
    clicked_pairs = click_counts.join(
        snapshot.read("user_clicks"), USER_NEWS_KEY
    ).select(*USER_NEWS_KEY, "react", "clicks")
    with_totals = skew_join(
        clicked_pairs, snapshot.read("counters"), "news_id", like=site.feedback
    )
    return with_totals.select(*clicked_pairs.columns, "click_count")


RECORD_CLICKS_SQL = f"""WITH {ACCEPTED_CTE},
clicked AS (SELECT user_id, news_id, count(*) AS clicks FROM accepted WHERE action = 'click' GROUP BY ALL)
SELECT user_id, news_id, CASE WHEN c.user_id IS NULL OR react = 'none' THEN 'click' ELSE react END AS react, clicks,
    (coalesce(click_count, 0) + sum(clicks) OVER (PARTITION BY news_id))::BIGINT AS click_count
FROM clicked JOIN news USING (news_id) LEFT JOIN user_clicks c USING (user_id, news_id)"""


def apply_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reaction table with the logged clicks applied, without writing any output."""
    site = SiteTables(spark, data_dir)
    return rules.apply_clicks(
        site.user_clicks, rules.get_accepted_events(site.feedback, site.news)
    ).select(*USER_NEWS_KEY, "react")


APPLY_CLICKS_SQL = f"""WITH {ACCEPTED_CTE},
clicked AS (SELECT DISTINCT user_id, news_id FROM accepted WHERE action = 'click')
SELECT user_id, news_id,
    CASE WHEN k.user_id IS NOT NULL AND (c.user_id IS NULL OR react = 'none') THEN 'click' ELSE react END AS react
FROM user_clicks c FULL JOIN clicked k USING (user_id, news_id)"""


def apply_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full log in two batches, in arrival order, and return each reaction with its change type."""
    site = SiteTables(spark, data_dir)
    target = create_scratch_dir(spark, "feedback")
    (median_event_id,) = site.feedback.agg(
        F.approx_percentile("event_id", 0.5, 100)
    ).first()
    in_first_batch = F.col("event_id") <= median_event_id
    for batch in (
        site.feedback.filter(in_first_batch),
        site.feedback.filter(~in_first_batch),
    ):
        snapshot = jobs.apply_feedback(batch, site.news, site.user_clicks, target)

    before = site.user_clicks.select(*USER_NEWS_KEY, F.struct("react").alias("before"))
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before.react").eqNullSafe(F.col("react")), "unchanged")
        .otherwise("updated")
    )
    return (
        snapshot.read("user_clicks")
        .join(before, USER_NEWS_KEY, "left")
        .select(*USER_NEWS_KEY, "react", change_type.alias("change"))
    )


APPLY_FEEDBACK_SQL = f"""WITH {FINAL_STATE_CTE}
SELECT s.*,
    CASE WHEN c.user_id IS NULL THEN 'inserted'
         WHEN c.react IS NOT DISTINCT FROM s.react THEN 'unchanged' ELSE 'updated' END AS change
FROM final_state s LEFT JOIN user_clicks c USING (user_id, news_id)"""
