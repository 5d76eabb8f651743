import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.llm import mixing
from broadsheet.llm.mixing import (
    TemperatureTarget,
    build_mixture,
    profile,
    sample_mixture,
)
from broadsheet.llm.words import WORD_PATTERN
from tests.llm.corpora import make_edge_case_documents
from tests.support import assert_rows_equal, collect_sorted, table

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


@pytest.mark.parametrize("cells_in_one_task", [100, 0], ids=["one task", "joins"])
def test_weights_match_reference_raking(spark, monkeypatch, cells_in_one_task):
    monkeypatch.setattr(mixing, "CELLS_IN_ONE_TASK", cells_in_one_task)
    targets = {
        "source": {"web": 5, "books": 3, None: 2},
        "lang": {"en": 1, "de": 1},
        "topic": {"law": 1, "art": 3},
    }
    tokens = np.random.default_rng(4).integers(500, 900, size=(3, 2, 2))
    fitted = tokens.astype(float)
    for _, (axis, weights) in product(range(50), enumerate(targets.values())):
        totals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.2
            * tokens.sum()
            * np.reshape(list(weights.values()), totals.shape)
            / sum(weights.values())
            / totals
        )

    rows = [
        (key, *cell, int(tokens.flat[key]))
        for key, cell in enumerate(product(*targets.values()))
    ]
    mixture = build_mixture(
        table(spark, PROFILES_SCHEMA, rows), targets, token_share=0.2
    )
    assert mixture.converged
    assert_rows_equal(
        mixture.documents.select("doc_id", "probability"),
        enumerate((fitted / tokens).ravel().tolist()),
        1e-4,
    )


def test_sample_meets_targets_and_fully_includes_small_source(spark):
    source_expr = "CASE WHEN id % 50 = 0 THEN 'rare' WHEN id % 50 < 6 THEN 'spam' WHEN id % 50 < 20 THEN 'a' ELSE 'b' END"
    columns = [
        "id AS doc_id",
        f"{source_expr} AS source",
        "if(id % 7 < 5, 'en', 'de') AS lang",
        "100 AS n_tokens",
    ]
    targets = {
        "source": {"rare": 1, "a": 1, "b": 1, "absent": 1},
        "lang": TemperatureTarget(0.5),
    }
    mixture = build_mixture(
        spark.range(35_000).selectExpr(*columns), targets, token_share=0.4
    )

    english_tokens = 1.4e6 * 5**0.5 / (5**0.5 + 2**0.5)
    target_tokens = {
        "rare": 70_000,
        "a": 665_000,
        "b": 665_000,
        "en": english_tokens,
        "de": 1.4e6 - english_tokens,
    }
    sampled_counts = Counter(
        value
        for row in collect_sorted(mixture.documents.filter("sampled"), "source", "lang")
        for value in row
    )
    assert {
        value: 100 * count for value, count in sampled_counts.items()
    } == pytest.approx(target_tokens, rel=0.03)
    assert dict(
        collect_sorted(mixture.marginals, "value", "expected_tokens")
    ) == pytest.approx(target_tokens, rel=1e-3)


def test_saturated_cell_keeps_other_cells_proportional(spark):
    dimension_values = [("a", "b", "c"), ("en", "de")]
    tokens = [6000, 1500, 900, 800, 1000, 100]
    rows = [
        (key, *cell, None, tokens[key])
        for key, cell in enumerate(product(*dimension_values))
    ]
    mixture = build_mixture(
        table(spark, PROFILES_SCHEMA, rows),
        {"source": {"a": 4, "b": 2, "c": 3}, "lang": {"en": 3, "de": 2}},
        0.3,
    )
    probabilities = np.reshape(
        collect_sorted(mixture.documents, "doc_id", "probability"), (3, 2, 2)
    )[..., 1]
    assert (
        mixture.converged and probabilities[2, 1] == 1 and probabilities[:2].max() < 1
    )
    assert probabilities[0, 1] / probabilities[0, 0] == pytest.approx(
        probabilities[1, 1] / probabilities[1, 0]
    )
    target_tokens, expected_tokens = zip(
        *collect_sorted(mixture.marginals, "target_tokens", "expected_tokens")
    )
    assert expected_tokens == pytest.approx(target_tokens, rel=2e-4)


def test_conflicting_targets_report_non_convergence(spark):
    profiles = table(
        spark,
        PROFILES_SCHEMA,
        [
            (1, "a", "en", None, 10),
            (2, "b", "de", None, 10),
            (3, "b", "de", None, None),
        ],
    )
    mixture = build_mixture(
        profiles,
        {"source": {"a": 1, "b": 3}, "lang": {"en": 3, "de": 1}},
        0.5,
        max_sweeps=4,
    )
    assert not mixture.converged and mixture.documents.count() == 3


def test_handles_edge_case_documents(spark):
    texts = {
        1: "The SERVER's password and license",
        2: None,
        3: "",
        4: "court, theorem",
        6: "word " * 10**5,
    }
    expected = [
        (1, "s1", "l1", "software", 6),
        (2, "s2", None, "general", 0),
        (3, None, "l1", "general", 0),
        (4, "s1", None, "legal", 2),
        (6, None, None, "general", 10**5),
    ]
    result = build_mixture(
        profile(make_edge_case_documents(spark, texts)), token_share=1.0
    ).documents
    assert_rows_equal(result, [(*row, 1.0, True) for row in expected])


def test_supports_custom_topic_column(spark):
    documents = make_edge_case_documents(spark, {1: "a b", 2: "c", 3: None}).withColumn(
        "subject", F.col("doc_id") % 2
    )
    sampled_df = sample_mixture(
        documents, {"topic": {"1": 1.0}}, token_share=1.0, topic="subject"
    )
    assert sampled_df.columns == documents.columns and collect_sorted(
        sampled_df, "doc_id"
    ) == [(1,), (3,)]


def test_handles_empty_input(spark):
    mixture = build_mixture(profile(make_edge_case_documents(spark, {})))
    assert (
        mixture.converged
        and mixture.documents.isEmpty()
        and mixture.marginals.isEmpty()
    )


def test_tokenization_avoids_slow_regex_character_ranges(spark, monkeypatch):
    patterns = []
    original_extract = F.regexp_extract_all
    monkeypatch.setattr(
        F,
        "regexp_extract_all",
        lambda *args: patterns.append(args[1]) or original_extract(*args),
    )
    rows = [
        (code_point, f"a{chr(code_point)}B", "web", "en")
        for code_point in [*range(0x100), 0x4E2D, 0x1F600]
    ]
    profiles = profile(
        table(spark, "doc_id long, text string, source string, lang string", rows)
    )
    expected = [
        (code_point, len(re.findall(WORD_PATTERN, text.lower())))
        for code_point, text, _, _ in rows
    ]
    assert_rows_equal(profiles.select("doc_id", "n_tokens"), expected)
    (pattern,) = spark.range(1).select(*patterns).first()
    assert "-" not in pattern
