"""All keys and passwords here are synthetic test data from a seeded random generator."""

import random
from string import ascii_letters, digits

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from broadsheet.llm.forest import Forest
from broadsheet.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    scan_secrets,
    score_candidates,
    train_secret_model,
)
from tests.llm.corpora import make_edge_case_documents, generate_text
from tests.support import assert_rows_equal, collect_sorted, table

FINDINGS_SCHEMA = (
    "candidate string, path string, before string, after string, is_secret boolean"
)


def findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings in which each type of false positive differs from a secret in exactly one field."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        key = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
        secret = (key, "deploy/prod.env", f'{rng.choice(["token", "apiKey"])} = "', '"')
        false_positives = [
            ("_".join(rng.choices(DICTIONARY, k=5)), *secret[1:]),
            ("".join(sorted(key)), *secret[1:]),
            (key, "tests/fixtures.json", *secret[2:]),
            (*secret[:2], 'checksum = "', '"'),
        ]
        rows.append(
            (*secret, True)
            if rng.random() < 0.4
            else (*rng.choice(false_positives), False)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "a", "b", "c", True), ("unlabelled", None, None, None, None)]
    return train_secret_model(
        table(spark, FINDINGS_SCHEMA, findings(1, 1500) + invalid_rows),
        max_findings=1000,
        trees=16,
    )


def test_filters_held_out_false_positives(spark, model):
    holdout_df = table(spark, FINDINGS_SCHEMA, findings(2, 400)).withColumnRenamed(
        "is_secret", "label"
    )
    predictions = collect_sorted(
        score_candidates(holdout_df, model), "label", "is_secret"
    )
    assert sum(label == prediction for label, prediction in predictions) >= 0.98 * 400


def test_candidates_include_offsets_and_context(spark):
    text = '😀 one\npass = "hunter22" or db://me:s3cr3t!@host?key=abcdefgh12&x\nshort abcdefghijklmnop== end'
    candidates = collect_sorted(
        find_candidates(make_edge_case_documents(spark, {1: text}), "source"),
        "start",
        "end",
        "candidate",
        "before",
    )
    assert [row[2] for row in candidates] == [
        "hunter22",
        "s3cr3t!",
        "abcdefgh12",
        "abcdefghijklmnop==",
    ]
    assert all(text[start:end] == candidate for start, end, candidate, _ in candidates)
    assert (candidates[0][3], candidates[3][3]) == ('pass = "', "short ")


def test_handles_edge_case_documents(spark, model):
    key = next(row[0] for row in findings(3, 9) if row[4])
    long_prefix = generate_text(random.Random(4), 50_000) + '\ntoken = "'
    texts = {
        1: f'token = "{key}"',
        2: None,
        3: "",
        4: f'checksum = "{key}"',
        5: f'{long_prefix}{key}"',
        6: "x" * 10**5,
    }
    result = scan_secrets(
        make_edge_case_documents(spark, texts), model, "source"
    ).select("doc_id", "start", "preview", "is_secret")
    preview = key[:3] + "..."
    expected = [
        (1, 9, preview, True),
        (4, 12, preview, False),
        (5, len(long_prefix), preview, True),
        (6, 0, "xxx...", False),
    ]
    assert_rows_equal(result, expected)
    assert_rows_equal(scan_secrets(make_edge_case_documents(spark, {}), model), [])


def test_flags_all_candidates_without_training_data(spark):
    result = scan_secrets(
        make_edge_case_documents(spark, {1: "a" * 20}),
        train_secret_model(table(spark, FINDINGS_SCHEMA, [])),
    )
    assert collect_sorted(result, "score", "is_secret") == [(1.0, True)]


def test_forest_sql_expression_matches_mllib_predictions(spark):
    columns = [
        "sin(id) / 1e5 AS a",
        "cos(id * 3) AS b",
        "double(sin(id) > cos(id * 3)) AS label",
    ]
    df = spark.range(500).selectExpr(*columns)
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    rf_model = RandomForestRegressor(numTrees=5, maxDepth=4, seed=1).fit(features_df)
    predictions_df = rf_model.transform(features_df).select(
        "prediction", Forest.of(rf_model, ["a", "b"]).probability()
    )
    assert all(
        actual == pytest.approx(expected)
        for expected, actual in predictions_df.collect()
    )
