"""Tests for toxicity tagging and scoring. The toxic terms are made-up placeholder words."""

import random
import re
from itertools import product

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.crf import ChainCRF, forward_backward
from broadsheet.llm.token_features import Tokeniser
from broadsheet.llm.token_labels import label_tokens, sample_labelled
from broadsheet.llm.toxicity import ToxicityModel, score_toxicity, train_tagger
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents, generate_text
from tests.support import (
    assert_rows_equal,
    collect_sorted,
    require_sample_data_dir,
    table,
)

TOXIC_WORDS = ["grubnik", "snarfle", "ölwurz"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("length", [1, 2, 9, 11])
def test_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(scale=3, size=length)
    has_previous = np.append(False, rng.random(length - 1) < 0.8)
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    transition_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ has_previous[
        1:
    ]
    weights = np.exp(tag_sequences @ scores + 1.7 * transition_counts)
    posterior = forward_backward(scores, has_previous, 1.7)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.bonds == pytest.approx(weights @ transition_counts / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_crf_tags_ambiguous_token_only_inside_toxic_span():
    features = np.tile(np.array([1, 1, 2, 3, 2, 1, 3, 1, 3, 1], np.uint64), 50)[None]
    tags = np.tile([0, 0, 1, 1, 1, 0, 0, 0, 0, 0], 50)
    has_previous = np.arange(500) % 10 > 0
    crf = ChainCRF.fit(features, has_previous, tags, penalty=0.1, iterations=100)
    assert crf.bond > 1 and np.array_equal(
        crf.marginals(features, has_previous) > 0.5, tags
    )


def test_tokeniser_returns_offsets_and_batch_independent_features():
    texts = ["", "Élan, 😀 élan_x", " ... ", "a ÉLAN"]
    tokens = Tokeniser()(texts)
    expected = [
        (i, *match.span())
        for i, text in enumerate(texts)
        for match in re.finditer(r"[^\W_]+", text)
    ]
    assert list(zip(tokens.text, tokens.start, tokens.end)) == expected
    assert (
        tokens.features[0, 0]
        == tokens.features[0, 1]
        == tokens.features[0, 4]
        != tokens.features[0, 3]
    )
    assert np.array_equal(tokens.features[:, 3:], Tokeniser()(texts[3:]).features)


def test_trained_tagger_detects_spans_in_edge_case_documents(spark):
    rng = random.Random(9)
    sequences = []
    for doc_id in range(300):
        prefix, span, suffix = (
            generate_text(rng, 20).split(),
            rng.sample(TOXIC_WORDS, doc_id % 3),
            generate_text(rng, 30).split(),
        )
        sequences.append(
            (
                doc_id,
                prefix + span + suffix,
                [0] * 20 + [1] * len(span) + [None] + [0] * 29,
            )
        )
    edge_cases = [
        (1000, None, None),
        (1001, [], []),
        (1002, ["a", None], [0, 0]),
        (1003, ["a", "b"], [0]),
    ]
    edge_cases.append((None, ["a"], None))
    tagger = train_tagger(
        table(
            spark,
            "doc_id long, words array<string>, tags array<int>",
            sequences + edge_cases,
        )
    )

    long_text = generate_text(rng, 150_000)
    texts = {
        1: "W1 w2, GRUBNIK ölwurz! W3",
        2: None,
        3: "",
        4: long_text,
        5: f"{long_text} snarfle w4",
        6: "?!",
    }
    scored = collect_sorted(
        score_toxicity(make_edge_case_documents(spark, texts), ToxicityModel(tagger))
    )
    assert [round(row[1]) for row in scored] == [1, 0, 0, 0, 1, 0] and scored[1][
        1:
    ] == (0.0, 0.0, 0.0, 0, [])
    toxic_spans = [
        texts[row[0]][span["start"] : span["end"]] for row in scored for span in row[-1]
    ]
    assert toxic_spans == ["GRUBNIK ölwurz", "snarfle"]
    assert_rows_equal(
        score_toxicity(make_edge_case_documents(spark, {}), ToxicityModel(tagger)), []
    )


def test_benign_words_in_duplicated_toxic_text_are_not_labelled_toxic(spark):
    rng = random.Random(10)
    toxic_texts = [
        f"{generate_text(rng, 40)} {' '.join(rng.sample(TOXIC_WORDS, 1 + i % 2))}"
        for i in range(30)
    ]
    texts = (
        toxic_texts
        + toxic_texts[:1] * 40
        + [generate_text(rng, 40) for _ in range(100)]
        + [None, "grubnik"]
    )
    labels = [(doc_id, int(doc_id < 70)) for doc_id in range(171)] + [
        (0, 0),
        (171, None),
        (None, 1),
    ]
    labelled = sample_labelled(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        table(spark, LABELS_SCHEMA, labels),
        1000,
    )
    tagged = collect_sorted(label_tokens(labelled))
    assert {
        word for _, words, tags in tagged for word, tag in zip(words, tags) if tag == 1
    } == set(TOXIC_WORDS)


def test_holdout_recall_and_false_positive_rate(spark):
    data_dir = require_sample_data_dir("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predictions = collect_sorted(scored.filter("held_out"), "toxic", "predicted")
    assert np.mean([predicted for toxic, predicted in predictions if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in predictions if not toxic]) <= 0.01
