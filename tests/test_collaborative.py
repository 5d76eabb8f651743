from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from broadsheet.operators import als, least_squares
from broadsheet.queries import collaborative as queries
from broadsheet.sources.tables import SiteTables
from tests import brute_force
from tests.sites import EDGE_CASE_SITE
from tests.support import (
    assert_approximates,
    assert_rows_equal,
    read_site,
    collect_sorted,
    require_sample_data_dir,
    sql_rows,
    get_user_ids,
    measure_peak_memory,
)

EDGE_CASE_RATINGS = brute_force.ratings(EDGE_CASE_SITE["user_clicks"])


def collect_factors(factors) -> tuple[dict, dict]:
    rows = collect_sorted(factors, "side", "id", "features")
    return tuple(
        {key: np.array(vector) for row_side, key, vector in rows if row_side == side}
        for side in ("user", "news")
    )


def assert_vectors_close(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    assert all(np.allclose(actual[key], expected[key], atol=1e-4) for key in actual)


@pytest.fixture(scope="module")
def sample(spark) -> tuple[SiteTables, list, list]:
    """Return the sample site, its stored (training) ratings, and later (holdout) ratings excluding cold-start ids."""
    site = SiteTables(spark, require_sample_data_dir("sf0.01"))
    tables = read_site(site.folder)
    train_pairs = {row[:2] for row in tables["user_clicks"]}
    user_ids, news_ids = map(set, zip(*train_pairs))
    reactions, _, _ = brute_force.replay(tables)
    holdout = [
        row
        for row in reactions
        if row[:2] not in train_pairs and row[0] in user_ids and row[1] in news_ids
    ]
    return (
        site,
        brute_force.ratings(tables["user_clicks"]),
        brute_force.ratings(holdout),
    )


@pytest.fixture(scope="module")
def odd_model(spark, odd_site):
    return queries.train_als(spark, odd_site.folder)


def test_factors_preserve_ids_and_user_vectors_are_optimal(odd_model):
    rating_counts = Counter(
        key
        for user_id, news_id, _ in EDGE_CASE_RATINGS
        for key in (("user", user_id), ("news", news_id))
    )
    assert_rows_equal(
        odd_model.drop("features"),
        [(*key, count) for key, count in rating_counts.items()],
    )
    user_factors, news_factors = collect_factors(odd_model)
    assert_vectors_close(
        user_factors, brute_force.solve_factors(EDGE_CASE_RATINGS, news_factors)
    )


def test_splitting_hot_keys_does_not_change_factors(odd_site, odd_model, monkeypatch):
    monkeypatch.setattr(
        least_squares, "MOST_RATINGS_PER_BLOCK", len(EDGE_CASE_RATINGS) // 3
    )
    split_model = als.RatingMatrix(
        als.reaction_ratings(odd_site.user_clicks), split_above=6
    ).fit(als.AlsSettings())
    assert all(
        count > 6
        for (count,) in collect_sorted(
            odd_model.groupBy("side").max("ratings").drop("side")
        )
    )
    for actual, expected in zip(
        collect_factors(split_model.factors()), collect_factors(odd_model)
    ):
        assert_vectors_close(actual, expected)


def test_training_loss_is_comparable_to_reference_als(sample):
    site, train, _ = sample
    user_factors, news_factors = collect_factors(
        als.train_als(als.reaction_ratings(site.user_clicks)).factors()
    )
    assert_vectors_close(user_factors, brute_force.solve_factors(train, news_factors))
    assert brute_force.als_loss(
        train, user_factors, news_factors
    ) <= 1.02 * brute_force.als_loss(train, *brute_force.fit_als(train))


def test_recommendations_match_brute_force_top_k_for_same_seed(
    spark, odd_site, odd_model
):
    top_k = brute_force.top_matches(*collect_factors(odd_model), 10)
    known_ratings = {row[:2]: row[2] for row in EDGE_CASE_RATINGS}
    assert_rows_equal(
        queries.als_top_k(spark, odd_site.folder),
        [(*row, known_ratings.get(row[:2])) for row in top_k],
        1e-6,
    )
    unseen = [
        row
        for row in top_k
        if row[:2] not in known_ratings and row[0] in get_user_ids(EDGE_CASE_SITE)
    ]
    assert_rows_equal(
        queries.recommend_collaborative(spark, odd_site.folder), unseen, 1e-6
    )


def test_training_stops_at_max_iterations_without_converging(odd_site):
    _, history = als.train_until_converged(
        als.reaction_ratings(odd_site.user_clicks), als.AlsSettings(iterations=2)
    )
    assert [(step.iteration, step.converged) for step in history] == [
        (1, False),
        (2, False),
    ]


def test_holdout_rmse_beats_mean_baseline(spark, sample):
    site, train, test = sample
    predictions = queries.als_holdout_predictions(spark, site.folder)
    assert_rows_equal(predictions.drop("prediction"), test)
    y_true, y_pred = np.array(collect_sorted(predictions, "rating", "prediction")).T
    rmse = np.sqrt(np.mean((y_true - y_pred) ** 2))
    assert rmse < np.sqrt(np.mean((y_true - np.mean([row[2] for row in train])) ** 2))
    assert rmse == pytest.approx(
        brute_force.rmse(test, *brute_force.fit_als(train)), rel=0.1
    )


@pytest.mark.parametrize("which", ["odd", "sample"])
def test_approximate_top_k_is_close_to_exact_and_covers_all_users(
    spark, odd_site, which
):
    data_dir = odd_site.folder if which == "odd" else require_sample_data_dir("sf0.01")
    exact_rows = sql_rows(data_dir, queries.FACTOR_TOP_K_SQL)
    vectors = {
        key: np.array(vector, float)
        for key, vector in read_site(data_dir)["embeddings"]
    }
    approx_df = queries.factor_top_k_approx(spark, data_dir)
    assert_approximates(approx_df, exact_rows, vectors, vectors, 0.85)
    assert set(collect_sorted(approx_df, "user_id")) == {row[:1] for row in exact_rows}


def make_dense_ratings(spark, size: int):
    columns = (
        f"id div {size} AS user_id",
        f"id % {size} AS news_id",
        "float(id % 7 / 8) AS rating",
    )
    return spark.range(size**2).selectExpr(*columns)


def test_send_emits_one_message_per_block_pair(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "MOST_RATINGS_PER_BLOCK", 1200)
    vectors = spark.range(60).selectExpr("id", "array(id, -id) AS features")
    messages = (
        least_squares.RatingBlocks(make_dense_ratings(spark, 60))
        .send("user_id", vectors)
        .collect()
    )
    assert len(messages) == 3 * 3
    assert Counter(key for message in messages for key in message.ids) == dict.fromkeys(
        range(60), 3
    )
    assert all(
        message.features == [value for key in message.ids for value in (key, -key)]
        for message in messages
    )


def test_fold_in_users_evaluates_ratings_once(spark):
    ratings = make_dense_ratings(spark, 10)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    model = als.train_als(ratings, als.AlsSettings(iterations=1))
    assert (
        als.fold_in_users(model, ratings.mapInArrow(count_rows, ratings.schema)).count()
        == 10
    )
    assert rows_evaluated.value == 100


def test_train_until_converged_materializes_only_final_article_factors(
    spark, monkeypatch
):
    ratings = make_dense_ratings(spark, 10)
    settings = als.AlsSettings(iterations=3)
    expected_factors = collect_factors(als.train_als(ratings, settings).factors())
    solved_sides = []
    original_solve = least_squares.RatingBlocks.solve
    monkeypatch.setattr(
        least_squares.RatingBlocks,
        "solve",
        lambda *args: solved_sides.append(args[1]) or original_solve(*args),
    )
    model, _ = als.train_until_converged(ratings, settings, tolerance=0)
    assert Counter(solved_sides) == {"user_id": 3, "news_id": 1}
    for actual, expected in zip(collect_factors(model.factors()), expected_factors):
        assert_vectors_close(actual, expected)


def test_solve_block_does_not_allocate_a_vector_per_rating():
    user_ids, news_ids = np.divmod(np.arange(1_000_000), 500)
    columns = {
        "id": user_ids,
        "other_id": news_ids,
        "split": user_ids < 0,
        "rating": np.ones(len(user_ids), np.float32),
    }
    packed = least_squares._pack_block(
        pa.table(
            columns | dict.fromkeys(["side", "block", "other_block"], 0 * user_ids)
        )
    )
    block = least_squares._Block(
        *(
            packed[name][0].values.to_numpy(False)
            for name in least_squares._Block._fields
        )
    )
    news_factors = np.random.default_rng(1).random((500, 10), np.float32)
    payload = {
        "ids": news_ids[:500],
        "features": news_factors.ravel(),
        "split_ids": news_ids[:0],
        "moments": np.zeros(0),
    }
    messages = pa.table({name: [values] for name, values in payload.items()})
    (solved, _), peak_bytes = measure_peak_memory(
        lambda: least_squares._solve_block(block, messages, 10, 0.1)
    )
    expected = np.linalg.solve(
        news_factors.T @ news_factors + 0.1 * 500 * np.eye(10), news_factors.sum(axis=0)
    )
    np.testing.assert_allclose(
        solved["features"].to_pylist(), [expected] * 2000, atol=1e-5
    )
    assert peak_bytes < len(user_ids) * news_factors[0].nbytes / 2
