"""Validate feedback events and apply them to the reaction state of each user-article pair.

| previous state            | click     | like   | hate   |
| ------------------------- | --------- | ------ | ------ |
| no row, `none` or `click` | `click`   | `like` | `hate` |
| anything else, even null  | unchanged | `like` | `hate` |

The result of any sequence of events therefore depends only on the latest opinion (like or hate) and on whether there
was a click. Both are independent of arrival order, and Spark partially aggregates them before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.reactions import ACTIONS, CLICK, OPINIONS, PLACEHOLDER
from broadsheet.operators.skew import HotKeys, skew_join
from broadsheet.schemas import USER_NEWS_KEY, SCHEMAS
from broadsheet.sources.scratch import materialize
from broadsheet.sources.sizing import fits_broadcast

EVENT_COLUMNS = SCHEMAS["feedback"].names
# Events are applied in this order.
EVENT_ORDER = ["ts", "event_id"]


def is_click() -> Column:
    return F.col("action").eqNullSafe(CLICK)


def is_opinion() -> Column:
    return F.col("action").isin(*OPINIONS)


def deduplicate_events(feedback: DataFrame) -> DataFrame:
    """Return one row per event. Duplicate deliveries are identical in every column."""
    return feedback.select(*EVENT_COLUMNS).distinct()


def filter_well_formed(feedback: DataFrame) -> DataFrame:
    """Keep rows with a user and a valid action. Does not check that the article exists."""
    return feedback.filter(F.isnotnull("user_id") & F.col("action").isin(*ACTIONS))


def validate_feedback(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Deduplicate events and add their `reject_reason`."""
    return with_reject_reason(deduplicate_events(feedback), news, like=feedback)


def with_reject_reason(
    events: DataFrame,
    news: DataFrame,
    like: DataFrame | None = None,
    referenced_news: DataFrame | None = None,
) -> DataFrame:
    """Add the first `reject_reason` that applies; null means accepted. See `skew.skew_join` for `like`.

    `referenced_news` must contain every `news_id` in `events`. If it is given and the catalogue is too large to
    broadcast, events are joined to the few ids missing from the catalogue, which avoids a shuffle join with all of it.
    """
    lookup_ids = news.select("news_id")
    is_unknown = F.isnull("listed")
    if referenced_news is not None and not fits_broadcast(lookup_ids):
        lookup_ids = materialize(
            referenced_news.select("news_id")
            .distinct()
            .join(lookup_ids, "news_id", "left_anti"),
            "unknown-news",
        )
        is_unknown = F.isnotnull("listed") | F.isnull("news_id")
    reason = (
        F.when(F.isnull("user_id"), "no_user")
        .when(F.isnull("action") | ~F.col("action").isin(*ACTIONS), "bad_action")
        .when(is_unknown, "unknown_news")
    )
    flagged = skew_join(
        events, lookup_ids.withColumn("listed", F.lit(True)), "news_id", "left", like
    )
    return flagged.select(*EVENT_COLUMNS, reason.alias("reject_reason"))


def filter_known_articles(
    df: DataFrame, news: DataFrame, like: DataFrame | HotKeys | None = None
) -> DataFrame:
    """Keep rows whose article exists in `news`. See `skew.skew_join` for `like`."""
    return skew_join(df, news.select("news_id"), "news_id", "left_semi", like).select(
        *df.columns
    )


def get_accepted_events(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Return the deduplicated events that pass validation."""
    return filter_known_articles(
        deduplicate_events(filter_well_formed(feedback)), news, like=feedback
    )


def latest_opinion() -> Column:
    """Return an aggregate for the latest like or hate as `struct<ts, event_id, action>`, null if there is none."""
    return F.max(F.when(is_opinion(), F.struct(*EVENT_ORDER, "action")))


def reaction_state(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Derive each pair's `react` from the log alone, with the `ts` and `event_id` of the event that determined it."""
    sort_key = F.struct(is_opinion().alias("outranks_clicks"), *EVENT_ORDER, "action")
    effective_events = (
        filter_well_formed(feedback)
        .groupBy(*USER_NEWS_KEY)
        .agg(F.max(sort_key).alias("call"))
    )
    state = effective_events.select(
        *USER_NEWS_KEY, F.col("call.action").alias("react"), "call.ts", "call.event_id"
    )
    return filter_known_articles(state, news, like=feedback)


def with_opinion_times(reactions: DataFrame) -> DataFrame:
    """Return reactions with the `ts` and `event_id` of their opinion, so older, late events cannot overwrite it.

    Both are null for a state that predates the log, which any logged opinion overwrites.
    """
    if "ts" not in reactions.columns:
        reactions = reactions.withColumns(
            {
                "ts": F.lit(None).cast("timestamp_ntz"),
                "event_id": F.lit(None).cast("long"),
            }
        )
    return reactions.select(*USER_NEWS_KEY, "react", *EVENT_ORDER)


def reaction_changes(reactions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the new state, `old_react` and number of `clicks` for each pair affected by the accepted `events`."""
    return _apply_state_transitions(reactions, events, "left")


def apply_events(reactions: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert accepted `events` and return the full reaction table. The result is independent of batching and order."""
    return with_opinion_times(_apply_state_transitions(reactions, events, "full"))


def apply_reactions(reactions: DataFrame, events: DataFrame) -> DataFrame:
    """Apply only the likes and hates in the accepted `events` to the reaction table, keeping the latest opinion."""
    return apply_events(reactions, events.filter(is_opinion()))


def apply_clicks(reactions: DataFrame, events: DataFrame) -> DataFrame:
    """Apply only the clicks in the accepted `events` to the reaction table. A click never overwrites an opinion."""
    return apply_events(reactions, events.filter(is_click()))


def _apply_state_transitions(
    reactions: DataFrame, events: DataFrame, how: str
) -> DataFrame:
    activity = events.groupBy(*USER_NEWS_KEY).agg(
        latest_opinion().alias("opinion"), F.count_if(is_click()).alias("clicks")
    )
    previous_state = with_opinion_times(reactions).select(
        *USER_NEWS_KEY,
        F.col("react").alias("old_react"),
        F.when(
            F.isnotnull("ts"), F.struct(*EVENT_ORDER, F.col("react").alias("action"))
        ).alias("old_opinion"),
        F.col("react").eqNullSafe(PLACEHOLDER).alias("unset"),
    )
    opinion = F.greatest("opinion", "old_opinion")
    is_first_click = (F.col("clicks") > 0) & F.coalesce("unset", F.lit(True))
    return activity.join(previous_state, USER_NEWS_KEY, how).select(
        *USER_NEWS_KEY,
        F.coalesce(opinion["action"], F.when(is_first_click, CLICK), "old_react").alias(
            "react"
        ),
        *(opinion[name].alias(name) for name in EVENT_ORDER),
        "old_react",
        "clicks",
    )
