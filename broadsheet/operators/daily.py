"""End-of-day snapshots of article counters and the popularity ranking.

Events are first aggregated to one row per key and day. Every subsequent window partition therefore holds at most one
row per day, even for a hot user-article pair or article.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.reactions import OPINIONS, state_count_delta, popularity_score
from broadsheet.operators.counts import COUNTER_COLUMNS, initial_counters
from broadsheet.operators.feedback import is_click, is_opinion, latest_opinion
from broadsheet.operators.ordering import top_per_group
from broadsheet.operators.popularity import POPULAR_COUNT, popularity_order
from broadsheet.operators.skew import skew_join
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import materialize

# Must be a power of two, so that a span either fits within one bucket of snapshots or covers whole buckets.
_SNAPSHOTS_PER_BUCKET = 32


def daily_news_stats(
    events: DataFrame, news: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return `day_clicks` and the three end-of-day counters for each article and day with an event.

    `events` must be well-formed and deduplicated. Events for unknown articles are dropped here.
    """
    dated_events = events.withColumn("day", F.col("ts").cast("date"))
    daily_opinions = (
        dated_events.filter(is_opinion())
        .groupBy(*USER_NEWS_KEY, "day")
        .agg(latest_opinion()["action"].alias("opinion"))
    )
    prev_opinion = F.coalesce(
        F.lag("opinion").over(Window.partitionBy(*USER_NEWS_KEY).orderBy("day")),
        "react",
    )
    opinion_deltas = daily_opinions.join(
        reactions.select(*USER_NEWS_KEY, "react"), USER_NEWS_KEY, "left"
    ).select(
        "news_id",
        "day",
        *(
            state_count_delta(prev_opinion, "opinion", name).alias(f"{name}_count")
            for name in OPINIONS
        ),
    )
    click_deltas = dated_events.filter(is_click()).select(
        "news_id", "day", F.lit(1).alias("click_count")
    )
    deltas = (
        opinion_deltas.unionByName(click_deltas, allowMissingColumns=True)
        .groupBy("news_id", "day")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_step")
                for name in COUNTER_COLUMNS
            )
        )
    )
    cumulative_window = (
        Window.partitionBy("news_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return deltas.join(initial_counters(news, reactions), "news_id").select(
        "news_id",
        "day",
        F.col("click_count_step").alias("day_clicks"),
        *(
            (F.col(name) + F.sum(f"{name}_step").over(cumulative_window)).alias(name)
            for name in COUNTER_COLUMNS
        ),
    )


def daily_top_popular(
    daily_stats: DataFrame, counters: DataFrame, n: int = POPULAR_COUNT
) -> DataFrame:
    """Return the top `n` of all articles at the end of each day in `daily_stats`, starting from `counters`."""
    scores = materialize(
        daily_stats.select(
            "news_id",
            F.unix_date("day").alias("day_number"),
            popularity_score().alias("score"),
        ),
        "daily",
    )
    first_day, last_day = (
        value or 0
        for value in scores.agg(F.min("day_number"), F.max("day_number")).first()
    )
    offset = F.col("day_number") - first_day
    initial_scores = counters.select(
        "news_id",
        F.lit(first_day - 1).alias("day_number"),
        popularity_score().alias("score"),
    )
    intervals = scores.unionByName(initial_scores).withColumns(
        {
            "start": F.greatest(offset, F.lit(0)),
            "end": F.lead(offset).over(
                Window.partitionBy("news_id").orderBy("day_number")
            ),
        }
    )
    days = scores.select(offset.alias("moment")).distinct()
    top_lists = popular_over_time(intervals, days, last_day - first_day, n)
    ranked = top_lists.select(
        F.date_from_unix_date(F.col("moment") + first_day).alias("day"),
        F.posexplode("popular"),
    )
    return ranked.select(
        "day", "col.news_id", "col.score", (F.col("pos") + 1).alias("rank")
    )


def popular_over_time(
    intervals: DataFrame,
    snapshots: DataFrame,
    last_snapshot: int,
    n: int = POPULAR_COUNT,
) -> DataFrame:
    """Return the top `n` articles per snapshot as `popular`, a ranked array of `news_id, score`.

    `snapshots` holds snapshot indices from 0 to `last_snapshot` in its `moment` column. Each row of `intervals` gives
    the `score` of a `news_id` over [`start`, `end`), where a null `end` means open-ended.

    Rather than being exploded to one row per snapshot, each interval is decomposed into aligned spans of 1, 2, 4, ...
    snapshots, as in a segment tree. Each span keeps its own top `n`, and each snapshot merges the few spans that
    contain it. The result is exact: an article outside a span's top `n` is outranked by `n` others at every snapshot
    in that span.
    """
    span_lengths = F.lit(
        [2**level for level in range(last_snapshot.bit_length() + 1)]
    ).cast("array<long>")
    bounded_intervals = intervals.withColumn(
        "end", F.coalesce("end", F.array_max(span_lengths))
    )
    spans = bounded_intervals.withColumn("length", F.explode(span_lengths)).withColumn(
        "span", F.explode(_decompose_interval())
    )
    candidates = top_per_group(spans, ["length", "span"], popularity_order(), n)
    span_top_n = candidates.groupBy("length", "span").agg(
        F.collect_list(F.struct((-F.col("score")).alias("cost"), "news_id")).alias(
            "leaders"
        )
    )
    return _merge_span_top_n(span_top_n, snapshots, span_lengths, n)


def _merge_span_top_n(
    span_top_n: DataFrame, snapshots: DataFrame, span_lengths: Column, n: int
) -> DataFrame:
    """Merge the per-span top `n` lists into one top `n` per snapshot.

    Each list is shuffled once per bucket of adjacent snapshots rather than once per snapshot.
    """
    by_bucket = snapshots.groupBy(
        F.expr(f"moment div {_SNAPSHOTS_PER_BUCKET}").alias("run")
    )
    buckets = materialize(
        by_bucket.agg(F.sort_array(F.collect_set("moment")).alias("moments")), "runs"
    )
    bucket_levels = buckets.select("run", F.explode(span_lengths).alias("length"))
    span_bounds = (
        F.expr(f"(run * {_SNAPSHOTS_PER_BUCKET} + {offset}) div length")
        for offset in (0, _SNAPSHOTS_PER_BUCKET - 1)
    )
    overlapping = skew_join(
        bucket_levels.withColumn("span", F.explode(F.sequence(*span_bounds))),
        span_top_n,
        ["length", "span"],
    )
    covers_bucket = F.col("length") >= _SNAPSHOTS_PER_BUCKET
    partial_span = F.struct(
        F.expr("span * length AS first"),
        F.expr("(span + 1) * length - 1 AS last"),
        "leaders",
    )

    def merge_top_n(lists: Column) -> Column:
        return F.slice(F.sort_array(F.flatten(lists)), 1, n)

    def build_ranking(snapshot: Column) -> Column:
        containing_spans = F.filter(
            "parts", lambda span: snapshot.between(span["first"], span["last"])
        )
        popular = F.transform(
            merge_top_n(F.concat(containing_spans["leaders"], F.array("throughout"))),
            lambda entry: F.struct(
                entry.news_id.alias("news_id"), (0 - entry.cost).alias("score")
            ),
        )
        return F.struct(snapshot.alias("moment"), popular.alias("popular"))

    per_bucket = (
        overlapping.repartition("run")
        .groupBy("run")
        .agg(
            merge_top_n(F.collect_list(F.when(covers_bucket, F.col("leaders")))).alias(
                "throughout"
            ),
            F.collect_list(F.when(~covers_bucket, partial_span)).alias("parts"),
        )
    )
    return (
        per_bucket.join(buckets, "run")
        .select(F.inline(F.transform("moments", build_ranking)))
        .filter(F.size("popular") > 0)
    )


def _decompose_interval() -> Column:
    """Return the spans of `length` contained in [`start`, `end`) whose parent span, twice as long, is not."""
    start_span = F.ceil(F.col("start") / F.col("length"))
    end_span = F.floor(F.col("end") / F.col("length"))
    boundary_spans = F.array(
        F.when(start_span % 2 == 1, start_span), F.when(end_span % 2 == 1, end_span - 1)
    )
    return F.when(start_span < end_span, F.array_compact(boundary_spans))
