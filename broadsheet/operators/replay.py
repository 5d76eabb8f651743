"""Replay accepted feedback events in order to reconstruct the history that the site's tables overwrite.

The site responds to each event with current counts and keeps no history. Here each event becomes a delta of -1, 0 or
1 per counter, and a running total gives the counts at any point in time. Both the ordering within a user-article pair
and the per-article totals use the `running` module, which spreads hot pairs and hot articles across tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.reactions import (
    CLICK,
    HATE,
    LIKE,
    OPINIONS,
    PLACEHOLDER,
    state_count_delta,
    state_indicator,
)
from broadsheet.operators.counts import (
    COUNTER_COLUMNS,
    reaction_counts,
    initial_counters,
)
from broadsheet.operators.feedback import (
    EVENT_COLUMNS,
    EVENT_ORDER,
    get_accepted_events,
    deduplicate_events,
    is_click,
    is_opinion,
    filter_known_articles,
    filter_well_formed,
)
from broadsheet.operators.running import with_previous_value, with_running_totals
from broadsheet.operators.skew import HotKeys
from broadsheet.schemas import USER_NEWS_KEY


def click_responses(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Return the article's `click_count` immediately after each accepted click."""
    hot_keys = HotKeys(feedback.filter(is_click()), "news_id")
    deltas = _union_timeline(
        news.select("news_id", "click_count"),
        filter_known_articles(_click_deltas(feedback), news, hot_keys),
    )
    totals = with_running_totals(
        deltas, ["news_id"], EVENT_ORDER, ["click_count"], hot_keys
    )
    return totals.filter(F.isnotnull("event_id")).select(
        "event_id", "news_id", "click_count"
    )


def reaction_responses(
    feedback: DataFrame, news: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return the article's `like_count` and `hate_count` immediately after each accepted like or hate."""
    hot_keys = HotKeys(feedback.filter(is_opinion()), "news_id")
    opinion_deltas = filter_known_articles(
        _logged_opinion_deltas(feedback, reactions), news, hot_keys
    )
    deltas = _union_timeline(reaction_counts(reactions, news), opinion_deltas)
    totals = with_running_totals(
        deltas, ["news_id"], EVENT_ORDER, ["like_count", "hate_count"], hot_keys
    )
    return totals.filter(F.isnotnull("event_id")).select(
        "event_id", "news_id", "like_count", "hate_count"
    )


def counter_deltas(feedback: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return the counter deltas of each well-formed event, including for unknown articles. Null means no change."""
    return _union_timeline(
        _click_deltas(feedback), _logged_opinion_deltas(feedback, reactions)
    )


def news_detail_as_of(
    requests: DataFrame, feedback: DataFrame, news: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return counters and viewer flags as of each request for a known article, including events at the same `ts`."""
    return counters_as_of(
        requests, feedback, initial_counters(news, reactions), reactions
    )


def counters_as_of(
    requests: DataFrame,
    feedback: DataFrame,
    counters: DataFrame,
    reactions: DataFrame,
    repeats: bool = True,
) -> DataFrame:
    """Compute `news_detail_as_of` from initial `counters`. `reactions` only needs the pairs present in the input.

    Pass `repeats=False` if `feedback` is already deduplicated, to avoid shuffling all events.
    """
    # Events have a null request id and nulls sort first, so they precede requests with the same timestamp.
    order_by = ["ts", "request_id", "event_id"]
    skew_hint = _union_timeline(feedback, requests)
    unique_requests = requests.select("request_id", "ts", *USER_NEWS_KEY).distinct()
    opinions = filter_well_formed(feedback).filter(is_opinion()).select(*EVENT_COLUMNS)
    timeline = _union_timeline(
        _stored_opinions(reactions),
        deduplicate_events(opinions) if repeats else opinions,
        unique_requests,
    )
    with_previous = with_previous_value(
        timeline,
        USER_NEWS_KEY,
        order_by,
        "action",
        "opinion_before",
        skew_hint.filter(~is_click()),
    )
    is_request = F.isnotnull("request_id")
    viewer_cols = (
        F.when(is_request, F.col(name)).alias(name)
        for name in ("user_id", "opinion_before")
    )
    requests_and_changes = with_previous.filter(
        F.isnotnull("ts")
        & (is_request | ~F.col("action").eqNullSafe(F.col("opinion_before")))
    )
    # Only articles with counters are flagged `known`, so the rest can be filtered out without a join.
    deltas = _union_timeline(
        counters.withColumn("known", F.lit(1)),
        _click_deltas(feedback, repeats),
        requests_and_changes.select(
            "news_id", *order_by, *viewer_cols, *_opinion_delta_columns()
        ),
    )
    # Events with the same timestamp can be summed in any order. A one-byte salt is enough to split a burst across tasks.
    salt = F.pmod(F.xxhash64("event_id"), F.lit(128)).cast("byte")
    deltas, skew_hint = (
        df.withColumn("lot", salt).drop("event_id") for df in (deltas, skew_hint)
    )
    totals = with_running_totals(
        deltas,
        ["news_id"],
        ["ts", "request_id", "lot"],
        [*COUNTER_COLUMNS, "known"],
        skew_hint,
    )
    flags = [
        state_indicator("opinion_before", LIKE).alias("liked"),
        state_indicator("opinion_before", HATE).alias("hated"),
    ]
    return totals.filter("request_id IS NOT NULL AND known > 0").select(
        "request_id", *USER_NEWS_KEY, *COUNTER_COLUMNS, *flags
    )


def reaction_state_history(
    feedback: DataFrame, news: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return one row per accepted event that creates or changes a pair's state, with its validity interval."""
    raw_opinions = feedback.filter(is_opinion())
    opinions = get_accepted_events(raw_opinions, news).withColumnRenamed(
        "action", "react"
    )
    states = _union_timeline(_initial_states(feedback, news, reactions), opinions)
    with_previous = with_previous_value(
        states, USER_NEWS_KEY, EVENT_ORDER, "react", "old_react", raw_opinions
    )
    changes = with_previous.filter(
        F.isnotnull("ts") & ~F.col("react").eqNullSafe(F.col("old_react"))
    )
    intervals = with_previous_value(
        changes,
        USER_NEWS_KEY,
        EVENT_ORDER,
        "ts",
        "valid_to",
        raw_opinions,
        backwards=True,
    )
    return intervals.select(
        "event_id",
        *USER_NEWS_KEY,
        "old_react",
        F.col("react").alias("new_react"),
        F.col("ts").alias("valid_from"),
        "valid_to",
    )


def _initial_states(
    feedback: DataFrame, news: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return each logged pair's stored state, plus its first event if that is a click and no state is set yet.

    No other click can change a pair's state.
    """
    first_events = (
        filter_well_formed(feedback)
        .groupBy(*USER_NEWS_KEY)
        .agg(F.min(F.struct(*EVENT_ORDER, "action")).alias("first"))
    )
    stored = reactions.select(
        *USER_NEWS_KEY, "react", F.col("react").eqNullSafe(PLACEHOLDER).alias("unset")
    )
    is_initial_click = (F.col("first.action") == CLICK) & F.coalesce(
        "unset", F.lit(True)
    )
    stored_state = F.struct(
        *(F.lit(None).alias(name) for name in EVENT_ORDER),
        F.col("react").alias("action"),
    )
    states = F.array_compact(
        F.array(
            F.when(F.isnotnull("react"), stored_state),
            F.when(is_initial_click, F.col("first")),
        )
    )
    states_df = first_events.join(stored, USER_NEWS_KEY, "left").select(
        *USER_NEWS_KEY, F.inline(states).alias(*EVENT_ORDER, "react")
    )
    return filter_known_articles(states_df, news, like=feedback)


def _union_timeline(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas by name. Stored rows have a null `ts`, so they sort before all events."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _stored_opinions(reactions: DataFrame) -> DataFrame:
    return reactions.filter(F.col("react").isin(*OPINIONS)).select(
        *USER_NEWS_KEY, F.col("react").alias("action")
    )


def _click_deltas(feedback: DataFrame, repeats: bool = True) -> DataFrame:
    clicks = (
        filter_well_formed(feedback).filter(is_click()).select("news_id", *EVENT_ORDER)
    )
    return (clicks.distinct() if repeats else clicks).withColumn(
        "click_count", F.lit(1)
    )


def _logged_opinion_deltas(feedback: DataFrame, reactions: DataFrame) -> DataFrame:
    raw_opinions = feedback.filter(is_opinion())
    opinions = _union_timeline(
        _stored_opinions(reactions),
        deduplicate_events(filter_well_formed(raw_opinions)),
    )
    events = with_previous_value(
        opinions, USER_NEWS_KEY, EVENT_ORDER, "action", "opinion_before", raw_opinions
    ).filter(F.isnotnull("ts"))
    return events.select("news_id", *EVENT_ORDER, *_opinion_delta_columns())


def _opinion_delta_columns() -> list[Column]:
    opinion_after = F.coalesce("action", "opinion_before")
    return [
        state_count_delta("opinion_before", opinion_after, opinion).alias(
            f"{opinion}_count"
        )
        for opinion in OPINIONS
    ]
