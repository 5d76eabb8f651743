"""Process feedback and article requests in one job, so that every response has point-in-time counts.

Each input stream must arrive in event-time order, but the two may advance at different rates. Rows are processed up
to a watermark that both streams have passed; later rows are buffered in `waiting_rows`, part of the same snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.operators.cards import ARTICLE_FIELDS, VIEWER_FIELDS
from broadsheet.operators.replay import counters_as_of
from broadsheet.operators.skew import skew_join
from broadsheet.plans.feedback import count_calls, log_calls
from broadsheet.plans.site import start_counters, start_news
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import materialize
from broadsheet.sources.sizing import prefilter_by_keys
from broadsheet.sources.snapshots import Snapshot, next_snapshot
from broadsheet.streaming.runner import (
    deduplicate_stream,
    empty_batch,
    demultiplex_batch,
    publish_batches,
    multiplex_streams,
)

_STREAM_NAMES = ("call", "request")


def stream_live_detail(
    feedback: DataFrame,
    requests: DataFrame,
    news: DataFrame,
    reactions: DataFrame,
    target: str,
    every: str | None = None,
    repeats_within: str | None = None,
) -> StreamingQuery:
    """Keep `counters` and `user_clicks` current, and append one response per article request to `detail_answers`.

    A response reflects exactly the feedback events at or before the request's timestamp. Responses are never updated,
    so an out-of-order row takes effect on arrival. Once the streams end, `flush_pending_rows` processes the rest.
    """
    combined_stream = multiplex_streams(
        call=feedback,
        request=deduplicate_stream(requests, "request_id", repeats_within),
    )
    with next_snapshot(news.sparkSession, target) as snapshot:
        start_counters(snapshot, news, reactions)
        start_news(snapshot, news)
        if "waiting_rows" not in snapshot:
            _apply_pending_rows(
                snapshot, snapshot.replace("waiting_rows", empty_batch(combined_stream))
            )

    def apply_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        pending_df = snapshot.read("waiting_rows").unionByName(batch_df)
        # Each stream's latest row is still buffered, so these are the maximum event times seen so far.
        max_event_times = pending_df.agg(
            *(F.max(f"{name}.ts").cast("string") for name in _STREAM_NAMES)
        ).first()
        watermark = F.lit(min(max_event_times) if all(max_event_times) else None).cast(
            "timestamp_ntz"
        )
        is_ready = (
            F.coalesce(*(f"{name}.ts" for name in _STREAM_NAMES)) < watermark
        ).eqNullSafe(True)
        snapshot.replace("waiting_rows", pending_df.filter(~is_ready))
        _apply_pending_rows(snapshot, pending_df.filter(is_ready))

    return publish_batches(combined_stream, target, "live-details", apply_batch, every)


def flush_pending_rows(spark: SparkSession, target: str) -> Snapshot:
    """Process the feedback events and requests still buffered by a stopped `stream_live_detail` query."""
    with next_snapshot(spark, target) as snapshot:
        pending_df = snapshot.read("waiting_rows")
        _apply_pending_rows(snapshot, pending_df)
        snapshot.replace("waiting_rows", pending_df.limit(0))
    return snapshot


def _apply_pending_rows(snapshot: Snapshot, pending_df: DataFrame) -> None:
    """Answer the requests in `pending_df` by replaying its new events over the current state, then apply the events."""
    events = log_calls(snapshot, demultiplex_batch(pending_df, "call"))
    requests = demultiplex_batch(pending_df, "request")
    user_news_keys = events.select(*USER_NEWS_KEY).union(
        requests.select(*USER_NEWS_KEY)
    )
    affected_reactions = snapshot.read("user_clicks", needed=user_news_keys).join(
        user_news_keys.distinct(), USER_NEWS_KEY, "left_semi"
    )
    prior_reactions = materialize(affected_reactions, "reactions")

    # The distinct IDs are small enough to prefilter with, keeping other articles' events and texts out of the shuffles.
    requested_ids = materialize(requests.select("news_id").distinct(), "asked")
    counters = snapshot.read("counters", needed=requested_ids)
    as_of_counters = counters_as_of(
        requests,
        prefilter_by_keys(events, requested_ids),
        counters,
        prior_reactions,
        repeats=False,
    ).drop(*USER_NEWS_KEY)
    texts = snapshot.read("article_texts", needed=requested_ids).select(
        "news_id", "category", "content"
    )
    cards = skew_join(
        requests.join(as_of_counters, "request_id", "left"),
        texts,
        "news_id",
        "left",
        like=requests,
    )
    is_found = F.isnotnull("click_count").alias("found")
    snapshot.append(
        "detail_answers",
        cards.select(
            "request_id", *USER_NEWS_KEY, is_found, *ARTICLE_FIELDS, *VIEWER_FIELDS
        ),
    )
    count_calls(snapshot, events, prior_reactions)
