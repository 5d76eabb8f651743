import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from broadsheet.functions import reactions, text, vectors
from tests.support import table


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each input in `cases` to its expected output."""

    def assert_cases(column_func, cases: dict, data_type: str = "string") -> None:
        input_df = table(spark, f"value {data_type}", [(value,) for value in cases])
        assert [
            row[0] for row in input_df.select(column_func("value")).collect()
        ] == list(cases.values())

    return assert_cases


def test_clean_category_strips_unicode_digits(check):
    check(
        text.clean_category,
        {
            "交通214": "交通",
            "交通２１4": "交通",
            "a1b22": "ab",
            "123": "",
            "三²": "三²",
            None: None,
        },
    )


def test_normalize_newlines(check):
    check(text.normalize_newlines, {"a\r\nb\rc\n": "a\nb\nc\n", "\r\r\n": "\n\n"})


def test_truncate_content_counts_code_points(check):
    check(
        lambda value: text.truncate_content(value, 2),
        {"🙂🙂🙂": "🙂🙂", "a": "a", None: None},
    )
    check(text.truncate_content, {"x" * 70_000: "x" * 70_000})
    with pytest.raises(ValueError):
        text.truncate_content("value", -1)


def test_snippet(check):
    check(
        text.snippet,
        {"🙂" * 100: "🙂" * 100, "x" * 101: "x" * 100 + "...", "": "", None: ""},
    )


def test_han_bigrams(check):
    check(
        text.han_bigrams,
        {
            "交通新闻，今天": ["交通", "通新", "新闻", "今天"],
            "𠀀𠀁中a文": ["𠀀𠀁", "𠀁中"],
            None: [],
        },
    )


def test_reaction_rating(check):
    check(
        reactions.reaction_rating,
        {"like": 1.0, "hate": -1.0, "click": 0.5, "none": 0.0, "LIKE": 0.0, None: 0.0},
    )


def test_popularity_weights(check):
    check(
        lambda clicks: reactions.popularity_score(clicks, F.lit(1)),
        {3: 2.0, None: None},
        "long",
    )
    check(
        lambda clicks: reactions.popularity_score(clicks, F.lit(1), (1.0, 10.0)),
        {3: 13.0},
        "long",
    )


def test_is_valid_vector(check):
    invalid_vectors = [
        None,
        (),
        (1.0,),
        (1.0, None),
        (1.0, float("nan")),
        (1.0, float("-inf")),
    ]
    check(
        lambda value: vectors.is_valid_vector(value, 2),
        {(0.0, -1.0): True} | dict.fromkeys(invalid_vectors, False),
        "array<float>",
    )


def test_vector_values_preserves_explicit_zeros(spark):
    df = spark.createDataFrame(
        [(Vectors.sparse(9, [2, 5], [1.5, 0.0]),), (Vectors.dense(3.0),), (None,)],
        ["v"],
    )
    assert [row[0] for row in df.select(vectors.vector_values("v")).collect()] == [
        [1.5, 0.0],
        [3.0],
        [],
    ]
