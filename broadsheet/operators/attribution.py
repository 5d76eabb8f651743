"""Reconstruct impressions, which the site did not log, and attribute clicks to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.paging import PAGE_SIZE, page_of
from broadsheet.functions.reactions import popularity_score
from broadsheet.operators.counts import initial_counters
from broadsheet.operators.daily import popular_over_time
from broadsheet.operators.feed import validate_requests
from broadsheet.operators.feedback import (
    is_click,
    filter_known_articles,
    filter_well_formed,
)
from broadsheet.operators.popularity import POPULAR_COUNT
from broadsheet.operators.replay import counter_deltas
from broadsheet.operators.running import with_previous_value, with_running_totals
from broadsheet.operators.skew import HotKeys, skew_join
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import materialize


def popular_impressions(
    requests: DataFrame,
    feedback: DataFrame,
    news: DataFrame,
    reactions: DataFrame,
    n: int = POPULAR_COUNT,
) -> DataFrame:
    """Return the impressions of each valid feed request: `request_id`, `ts`, `position`, `user_id`, `news_id`, `score`.

    These are the requested page of the `n` most popular articles, excluding those the user had already seen. Each
    request uses the exact point-in-time ranking, including feedback events with the same timestamp as the request.
    """
    valid_requests = materialize(
        validate_requests(requests, "ts").filter(F.isnull("reject_reason")),
        "feed-requests",
    )
    moments, score_intervals = _score_history(valid_requests, feedback, news, reactions)
    pruned_intervals = _prune_score_intervals(
        materialize(score_intervals, "stretches"), n
    )
    rankings = popular_over_time(
        pruned_intervals, moments.select("moment"), max(moments.count() - 1, 0), n
    )
    rankings = materialize(rankings, "popular-lists")
    interactions = _first_interactions(rankings, feedback, reactions)

    # Each article the user has interacted with shifts their page down the ranking by at most one position.
    skip_counts = interactions.groupBy("user_id").agg(F.count("*").alias("skips"))
    depth = F.least("page", F.lit(n)) * PAGE_SIZE + F.least(
        F.coalesce("skips", F.lit(0)), F.lit(n)
    )
    enriched_requests = materialize(
        skew_join(
            skew_join(valid_requests, skip_counts, "user_id", "left"),
            moments,
            "ts",
            like=valid_requests,
        ),
        "feed-requests",
    )
    entries = F.posexplode(F.slice("popular", 1, depth.cast("int"))).alias(
        "place", "entry"
    )
    candidates = skew_join(enriched_requests, rankings, "moment").select(
        "request_id", "ts", "user_id", "page", entries
    )
    candidates = materialize(candidates.select("*", "entry.*").drop("entry"), "offered")

    unseen = skew_join(candidates, interactions, USER_NEWS_KEY, "left").filter(
        "stored IS NULL AND (first_call IS NULL OR first_call > ts)"
    )
    ranked = unseen.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("request_id").orderBy("place")),
    )
    return ranked.filter(page_of("position") == F.col("page")).select(
        "request_id", "ts", "position", *USER_NEWS_KEY, "score"
    )


def attribute_clicks(impressions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add `clicks`, attributing each click to the last strictly earlier impression for its user and article, if any."""
    clicks = (
        filter_well_formed(feedback)
        .filter(is_click())
        .select(*USER_NEWS_KEY, "ts", "event_id")
        .distinct()
    )
    # Clicks have a null request id and nulls sort first, so they precede impressions with the same timestamp.
    timeline = impressions.select(*USER_NEWS_KEY, "ts", "request_id").unionByName(
        clicks, allowMissingColumns=True
    )
    attributed = with_previous_value(
        timeline,
        USER_NEWS_KEY,
        ["ts", "request_id", "event_id"],
        "request_id",
        "shown_by",
    )
    click_counts = (
        attributed.filter("event_id IS NOT NULL AND shown_by IS NOT NULL")
        .groupBy(F.col("shown_by").alias("request_id"), "news_id")
        .agg(F.count("*").alias("clicks"))
    )
    joined = impressions.join(click_counts, ["request_id", "news_id"], "left")
    return joined.select(
        *impressions.columns, F.coalesce("clicks", F.lit(0)).alias("clicks")
    )


def _prune_score_intervals(score_intervals: DataFrame, n: int) -> DataFrame:
    """Drop score intervals that cannot reach the top `n`, because `n` articles always score higher."""
    min_scores = score_intervals.groupBy("news_id").agg(F.min("score").alias("score"))
    (threshold,) = (
        min_scores.orderBy(F.desc("score")).limit(n).agg(F.min("score")).first()
    )
    return score_intervals.filter(F.col("score") >= F.lit(threshold))


def _first_interactions(
    rankings: DataFrame, feedback: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return user-article pairs with a first event time (`first_call`) or `stored` reaction, for ranked articles."""
    ranked_news = materialize(
        rankings.select(F.explode("popular.news_id").alias("news_id")).distinct(),
        "listed",
    )
    first_events = (
        filter_known_articles(filter_well_formed(feedback), ranked_news)
        .groupBy(*USER_NEWS_KEY)
        .agg(F.min("ts").alias("first_call"))
    )
    # Stored reactions have no timestamp and predate every request.
    stored_reactions = filter_known_articles(
        reactions.select(*USER_NEWS_KEY, F.lit(True).alias("stored")), ranked_news
    )
    return materialize(
        first_events.join(stored_reactions, USER_NEWS_KEY, "full"), "met"
    )


def _score_history(
    requests: DataFrame, feedback: DataFrame, news: DataFrame, reactions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the request timestamps, indexed by `moment`, and each article's `moment` intervals of constant score."""
    deltas = counter_deltas(feedback, reactions).fillna(
        0, ["click_count", "like_count"]
    )
    score_deltas = (
        deltas.groupBy("news_id", "ts")
        .agg(F.sum(popularity_score()).alias("score"))
        .filter("score != 0")
    )
    request_times = requests.select("ts").distinct().withColumn("moment", F.lit(1))
    # An event takes effect at the `moment` equal to the number of distinct request timestamps strictly before it.
    timeline = score_deltas.unionByName(
        request_times, allowMissingColumns=True
    ).withColumns({"site": F.lit(0), "is_request": F.isnull("news_id")})
    order_by = ["ts", "is_request", "news_id"]
    indexed = materialize(
        with_running_totals(
            materialize(timeline, "timeline"), ["site"], order_by, ["moment"]
        ),
        "moments",
    )
    moments = indexed.filter("is_request").select(
        "ts", (F.col("moment") - 1).alias("moment")
    )

    initial_scores = initial_counters(news, reactions).select(
        "news_id", F.lit(0), popularity_score()
    )
    score_changes = (
        indexed.filter("NOT is_request")
        .select("news_id", "moment", "score")
        .union(initial_scores)
    )
    net_changes = score_changes.groupBy("news_id", "moment").agg(
        F.sum("score").alias("score")
    )
    valid_changes = materialize(
        filter_known_articles(net_changes, news, like=indexed), "score-steps"
    )
    hot_keys = HotKeys(valid_changes, "news_id")
    scores = with_running_totals(
        valid_changes, ["news_id"], ["moment"], ["score"], hot_keys
    )
    score_intervals = with_previous_value(
        scores, ["news_id"], ["moment"], "moment", "end", hot_keys, backwards=True
    )
    return moments, score_intervals.withColumnRenamed("moment", "start")
