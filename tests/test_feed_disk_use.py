"""Disk usage tests for feed generation, which must clean up intermediate data from earlier steps."""

from broadsheet.operators import least_squares
from broadsheet.operators.als import (
    AlsSettings,
    RatingMatrix,
    reaction_ratings,
    train_als,
)
from broadsheet.operators.feed import run_recommenders
from tests.support import assert_rows_equal, collect_sorted


def test_training_cleans_up_scratch_tables_from_earlier_iterations(
    wordy_site, scratch_tables
):
    def count_leftover_tables(iterations: int) -> int:
        before = scratch_tables()
        train_als(
            reaction_ratings(wordy_site.user_clicks), AlsSettings(iterations=iterations)
        )
        return (scratch_tables() - before).total()

    assert count_leftover_tables(6) == count_leftover_tables(2)


def test_model_is_unchanged_when_tasks_cannot_read_scratch_dir(odd_site, monkeypatch):
    monkeypatch.setattr(least_squares, "FEWEST_RATINGS_PER_BLOCK", 10)
    ratings = reaction_ratings(odd_site.user_clicks)
    settings = AlsSettings(iterations=2)
    expected = collect_sorted(
        RatingMatrix(ratings, split_above=20).fit(settings).factors()
    )
    monkeypatch.setattr(least_squares, "readable_in_tasks", lambda _: False)
    assert_rows_equal(
        RatingMatrix(ratings, split_above=20).fit(settings).factors(), expected, 1e-6
    )


def test_recommenders_leave_only_output_tables_on_disk(wordy_site, scratch_tables):
    tables = wordy_site.users, wordy_site.news, wordy_site.news, wordy_site.user_clicks
    run_recommenders(*tables, als=AlsSettings(iterations=2))
    assert scratch_tables() == {"collaborative-lists": 1, "content-lists": 1}
