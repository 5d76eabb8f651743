"""Check point-in-time reports against a brute-force replay of the event log."""

import random
import re
from collections import Counter
from datetime import datetime, time

import pytest

from broadsheet.operators.attribution import popular_impressions
from broadsheet.queries import replay as queries
from tests import brute_force
from tests.sites import EDGE_CASE_SITE
from tests.support import (
    assert_rows_equal,
    logged_events,
    timestamp_at_minute,
    shuffle_write_total,
    table,
    write_site,
)

ACCEPTED_EVENTS = brute_force.replay(EDGE_CASE_SITE)[2]


@pytest.fixture(scope="module")
def after_each_call() -> list[tuple]:
    """Return each accepted event with the resulting user-article reaction state and article counters."""
    states = (
        brute_force.state_at(EDGE_CASE_SITE, event[1], event[0])
        for event in ACCEPTED_EVENTS
    )
    return [
        (event, reactions[event[2:4]], counters[event[3]])
        for event, (reactions, counters) in zip(ACCEPTED_EVENTS, states)
    ]


def test_click_and_reaction_responses(spark, odd_site, after_each_call):
    clicks = [
        (event[0], event[3], counts[0])
        for event, _, counts in after_each_call
        if event[4] == "click"
    ]
    reactions = [
        (event[0], event[3], *counts[1:])
        for event, _, counts in after_each_call
        if event[4] != "click"
    ]
    assert_rows_equal(queries.click_responses(spark, odd_site.folder), clicks)
    assert_rows_equal(queries.reaction_responses(spark, odd_site.folder), reactions)


def test_reaction_state_history(spark, odd_site, after_each_call):
    states = {row[:2]: row[2] for row in EDGE_CASE_SITE["user_clicks"]}
    periods = []
    open_periods = {}
    for (event_id, ts, user_id, news_id, _), reaction, _ in after_each_call:
        if states.get(key := (user_id, news_id)) != reaction:
            if key in open_periods:
                open_periods[key][-1] = ts
            periods.append([event_id, *key, states.get(key), reaction, ts, None])
            states[key], open_periods[key] = reaction, periods[-1]
    assert_rows_equal(queries.reaction_state_history(spark, odd_site.folder), periods)


def test_news_detail_as_of(spark, odd_site):
    expected = [
        row[:3] + row[6:] for row in brute_force.live_details(EDGE_CASE_SITE) if row[3]
    ]
    assert_rows_equal(queries.news_detail_as_of(spark, odd_site.folder), expected)


def test_daily_top_popular(spark, odd_site):
    days = {event[1].date() for event in ACCEPTED_EVENTS}
    end_of_day_counters = {
        day: brute_force.state_at(EDGE_CASE_SITE, datetime.combine(day, time.max))[1]
        for day in days
    }
    rankings = {
        day: enumerate(brute_force.most_popular(counters), 1)
        for day, counters in end_of_day_counters.items()
    }
    expected = [
        (day, *entry, rank)
        for day, ranked in rankings.items()
        for rank, entry in ranked
    ]
    assert_rows_equal(queries.daily_top_popular(spark, odd_site.folder), expected)


def test_clicks_are_attributed_to_latest_impression(spark, tmp_path, as_if_large):
    rng = random.Random(4)
    pages = [None, "1", "02", "7", "10", "0", "x", "9" * 30]
    requests = [
        (key, *event[1:3], rng.choice(pages))
        for key, event in enumerate(rng.choices(ACCEPTED_EVENTS, k=120))
    ]
    tables = EDGE_CASE_SITE | {
        "feed_requests": [
            *requests,
            *requests[:5],
            (500, ACCEPTED_EVENTS[0][1], None, "1"),
        ]
    }
    impressions = []
    for request_id, ts, user_id, page in requests:
        if page is None or re.fullmatch("0*[1-9][0-9]*", page):
            reactions, counters = brute_force.state_at(tables, ts)
            feed = [
                entry
                for entry in brute_force.most_popular(counters)
                if (user_id, entry[0]) not in reactions
            ]
            page_entries = [
                ranked
                for ranked in enumerate(feed, 1)
                if (ranked[0] + 5) // 6 == int(page or 1)
            ]
            impressions += [
                (ts, request_id, position, user_id, *entry)
                for position, entry in page_entries
            ]
    clicks = (event for event in ACCEPTED_EVENTS if event[4] == "click")
    click_counts = Counter(
        max(
            (row for row in impressions if row[3:5] == c[2:4] and row[0] < c[1]),
            default=None,
        )
        for c in clicks
    )
    assert len(click_counts) > 5
    expected = [(*row[1:], click_counts[row]) for row in impressions]
    assert_rows_equal(
        queries.attribute_feed_clicks(spark, write_site(tmp_path, tables)), expected
    )


def test_impressions_do_not_shuffle_full_ranking_per_request(spark, tmp_path):
    news = table(
        spark, "news", [(key, "sports", "", 10_000 - key, 0) for key in range(200)]
    )
    requests = table(
        spark,
        "feed_requests",
        [(key, timestamp_at_minute(key), key % 2, "1") for key in range(500)],
    )
    clicks = table(
        spark,
        "feedback",
        [(key, timestamp_at_minute(key), 7, 0, "click") for key in range(500)],
    )
    with logged_events(spark, tmp_path / "log") as events:
        impressions = popular_impressions(
            requests, clicks, news, table(spark, "user_clicks", [(1, 2, "click")])
        )
        expected = [
            (
                key,
                position,
                news_id,
                (10_000 - news_id + (key + 1) * (news_id == 0)) / 2,
            )
            for key in range(500)
            for position, news_id in enumerate(
                [0, 1, 3, 4, 5, 6] if key % 2 else range(6), 1
            )
        ]
        assert_rows_equal(
            impressions.select("request_id", "position", "news_id", "score"), expected
        )
    assert shuffle_write_total(events) < 500 * 50
