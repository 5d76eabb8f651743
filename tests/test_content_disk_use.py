"""Disk usage tests for content recommendations, which shuffle ids rather than a vector per like or user."""

import pytest

from broadsheet.operators import content
from broadsheet.operators.tfidf import HAN_BIGRAMS, WHITESPACE, tfidf
from tests.support import assert_rows_equal, collect_sorted


@pytest.mark.parametrize("mode", [WHITESPACE, HAN_BIGRAMS])
def test_recommendations_are_unchanged_when_tasks_cannot_read_scratch_dir(
    odd_site, as_if_large, monkeypatch, mode
):
    tables = (
        odd_site.users.filter("user_id % 3 != 0"),
        tfidf(odd_site.news, mode).features,
        odd_site.user_clicks,
    )
    expected = collect_sorted(content.recommend_content(*tables))
    assert expected
    monkeypatch.setattr(content, "readable_in_tasks", lambda _: False)
    assert_rows_equal(content.recommend_content(*tables), expected)
