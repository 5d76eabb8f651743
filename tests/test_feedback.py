from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import counts, feedback
from broadsheet.queries.engagement import distinct_readers_approx
from broadsheet.schemas import USER_NEWS_KEY
from tests import brute_force
from tests.sites import EDGE_CASE_SITE
from tests.support import assert_rows_equal, timestamp_at_minute, collect_sorted, table

REACTIONS, COUNTERS, ACCEPTED = brute_force.replay(EDGE_CASE_SITE)


def test_worked_example(small_site):
    site = small_site
    rejected = feedback.validate_feedback(site.feedback, site.news).dropna(
        subset="reject_reason"
    )
    assert collect_sorted(rejected, "event_id", "reject_reason") == [
        (12, "bad_action"),
        (13, "no_user"),
        (14, "unknown_news"),
    ]
    reactions = [
        (1, 1, "like", 2),
        (1, 3, "hate", 5),
        (2, 1, "like", 6),
        (2, 4, "like", 10),
    ]
    clicks = [(2, 3, "click", 8), (3, 2, "click", 11)]
    assert_rows_equal(
        feedback.reaction_state(site.feedback, site.news).drop("ts"), reactions + clicks
    )
    stats = [
        (1, 2, 2, 0),
        (2, 1, 0, 0),
        (3, 2, 0, 1),
        (4, 0, 1, 0),
        *((news_id, 0, 0, 0) for news_id in range(5, 9)),
    ]
    assert_rows_equal(
        counts.news_stats(site.news, site.user_clicks, site.feedback), stats
    )


def test_all_short_event_histories_match_sequential_replay(spark):
    initial_states = ["no row", "none", "click", "like", "hate", None, "LIKE"]
    histories = [
        actions
        for length in range(5)
        for actions in product(["click", "like", "hate"], repeat=length)
    ]
    cases = list(enumerate(product(initial_states, histories)))
    tables = {
        "news": [(1, None, None, 0, 0)],
        "user_clicks": [
            (user_id, 1, state) for user_id, (state, _) in cases if state != "no row"
        ],
        "feedback": [
            (10 * user_id + step, timestamp_at_minute(step // 2), user_id, 1, action)
            for user_id, (_, actions) in cases
            for step, action in enumerate(actions)
        ],
    }
    user_clicks, events = (
        table(spark, name, tables[name]) for name in ("user_clicks", "feedback")
    )
    is_first_event = F.col("event_id") % 10 < 1
    for result in (
        feedback.apply_events(user_clicks, events),
        feedback.apply_events(
            feedback.apply_events(user_clicks, events.filter(~is_first_event)),
            events.filter(is_first_event),
        ),
        feedback.apply_clicks(feedback.apply_reactions(user_clicks, events), events),
    ):
        assert_rows_equal(
            result.select(*USER_NEWS_KEY, "react"), brute_force.replay(tables)[0]
        )


def test_distinct_reader_estimate_is_exact_at_low_cardinality(spark, odd_site):
    clicked_pairs = {event[2:4] for event in ACCEPTED if event[4] == "click"}
    expected = [
        (row[0], sum(news_id == row[0] for _, news_id in clicked_pairs))
        for row in EDGE_CASE_SITE["news"]
    ]
    assert_rows_equal(distinct_readers_approx(spark, odd_site.folder), expected)


def test_distinct_reader_estimate_is_accurate_at_high_cardinality_despite_duplicates(
    spark, small_site
):
    def estimate_readers(num_clicks: int, num_partitions: int) -> int:
        columns = ["id % 100000 AS user_id", "1L AS news_id", "'click' AS action"]
        clicks = spark.range(num_clicks, numPartitions=num_partitions).selectExpr(
            *columns
        )
        return (
            counts.estimate_distinct_readers(clicks, small_site.news)
            .filter("news_id = 1")
            .first()
            .readers
        )

    assert (
        estimate_readers(100_000, 1)
        == estimate_readers(370_000, 5)
        == pytest.approx(100_000, rel=0.04)
    )
