"""Tests for feed merging, JSON responses and the end-to-end pipeline."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest

from broadsheet.operators import feed
from broadsheet.operators.lists import nest_recommendations
from broadsheet.queries import popularity
from broadsheet.sources.snapshots import Snapshot
from tests import brute_force
from tests.sites import EDGE_CASE_SITE, SMALL_SITE
from tests.support import (
    assert_rows_equal,
    table,
    get_user_ids,
)

STORED_COUNTERS = [(row[0], *row[3:]) for row in EDGE_CASE_SITE["news"]]


def make_recommendation_lists(spark, news_ids_by_user: dict):
    rows = [
        (user_id, news_id, 0.0, rank)
        for user_id, news_ids in news_ids_by_user.items()
        for rank, news_id in enumerate(news_ids, start=1)
    ]
    return nest_recommendations(
        table(
            spark, "user_id long, news_id long, score double, rank int", reversed(rows)
        )
    )


def expected_edge_case_card(user_id: int, news_id: int) -> tuple:
    article = next(row for row in EDGE_CASE_SITE["news"] if row[0] == news_id)
    reaction_counts = Counter(
        reaction
        for _, row_news_id, reaction in EDGE_CASE_SITE["user_clicks"]
        if row_news_id == news_id
    )
    flags = [
        int((user_id, news_id, reaction) in EDGE_CASE_SITE["user_clicks"])
        for reaction in ("like", "hate")
    ]
    return (*article[:4], reaction_counts["like"], reaction_counts["hate"], *flags)


def read_json_lines(snapshot: Snapshot, table_name: str) -> list[dict]:
    files = [
        file
        for folder in snapshot.folders(table_name)
        for file in Path(folder).glob("*.json")
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_merge_candidates_deduplicates_keeping_first_position_and_source(spark):
    merged = feed.merge_candidates(
        collaborative=make_recommendation_lists(spark, {1: [6, 2]}),
        content=make_recommendation_lists(spark, {1: [2, 5]}),
        popular=make_recommendation_lists(spark, {1: [2, 4], 2: [4]}),
    )
    first_page = [
        (1, 6, "collaborative", 1, 1),
        (1, 2, "collaborative", 2, 1),
        (1, 5, "content", 3, 1),
    ]
    assert_rows_equal(
        feed.paginate(merged, page=1, per_page=3),
        [*first_page, (2, 4, "popular", 1, 1)],
    )
    assert_rows_equal(
        feed.paginate(merged, page=2, per_page=3), [(1, 4, "popular", 4, 2)]
    )
    assert_rows_equal(feed.paginate(merged, page=3, per_page=3), [])
    with pytest.raises(ValueError):
        feed.paginate(merged, page=0)


def test_hybrid_feed_rejects_unknown_sources(small_site):
    with pytest.raises(ValueError):
        feed.hybrid_feed(
            small_site.users,
            small_site.news,
            small_site.news,
            small_site.user_clicks,
            ["editorial"],
        )


def test_evaluate_popular_computes_precision_and_recall_on_holdout_likes(
    spark, odd_site
):
    train_pairs = {row[:2] for row in EDGE_CASE_SITE["user_clicks"]}
    counters = [(row[0], *row[3:]) for row in EDGE_CASE_SITE["news"]]
    recommended = {
        row[:2]
        for row in brute_force.feeds(
            get_user_ids(EDGE_CASE_SITE),
            {},
            counters,
            EDGE_CASE_SITE["user_clicks"],
            {},
        )
    }
    liked = {
        row[:2] for row in brute_force.replay(EDGE_CASE_SITE)[0] if row[2] == "like"
    } - train_pairs
    expected = []
    for user_id in get_user_ids(EDGE_CASE_SITE):
        num_recommended, num_liked, num_hits = (
            sum(pair[0] == user_id for pair in pairs)
            for pairs in (recommended, liked, recommended & liked)
        )
        expected.append(
            (
                user_id,
                num_recommended,
                num_liked,
                num_hits,
                *(
                    num_hits / count if count else None
                    for count in (num_recommended, num_liked)
                ),
            )
        )
    assert recommended & liked
    assert_rows_equal(popularity.evaluate_popular(spark, odd_site.folder), expected)
