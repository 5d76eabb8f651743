import random

import pytest

from broadsheet.llm import queries, tables
from broadsheet.llm.decontamination import find_contamination
from broadsheet.llm.positional_index import find_phrases, postings
from broadsheet.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_leading_columns_match_sql,
    make_edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support import assert_rows_equal, require_sample_data_dir, table


def matches(
    phrase: list[str], words: list[str], slop: int
) -> list[tuple[int, int, int]]:
    """Return (first position, last position, gaps) of the shortest match from each start, using a linear scan."""
    spans = []
    for first in (
        position for position, word in enumerate(words) if [word] == phrase[:1]
    ):
        remaining = list(phrase)
        for last in range(first, min(first + len(phrase) + slop, len(words))):
            remaining = remaining[words[last] == remaining[0] :]
            if not remaining:
                spans.append((first, last, last - first + 1 - len(phrase)))
                break
    return spans


def report(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    matched_positions = {True: set(), False: set()}
    matched_items = {True: set(), False: set()}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - 9, 1)):
            for first, last, gaps in matches(item_words[start : start + 10], words, 2):
                matched_positions[gaps == 0].update(range(first, last + 1))
                matched_items[gaps == 0].update({item_id} - {None})
    return (
        len(words),
        len(matched_positions[True]),
        len(matched_positions[False]),
        sorted(matched_items[True]),
        sorted(matched_items[False]),
        bool(matched_positions[True]),
    )


@pytest.mark.parametrize("slop", [0, 3])
def test_find_phrases_matches_linear_scan(spark, slop):
    rng = random.Random(slop)
    texts = {
        doc_id: rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(90))
        for doc_id in range(25)
    }
    phrases = {
        phrase_id: rng.choices("abcd", k=phrase_id % 7) for phrase_id in range(30)
    } | {30: ["a"] * 4, 31: ["a", "z"]}
    documents = table(
        spark, DOCUMENTS_SCHEMA, [(key, " ".join(text)) for key, text in texts.items()]
    )
    index = materialize(postings(documents), "index")
    expected = [
        (phrase_id, doc_id, *match)
        for phrase_id, phrase in phrases.items()
        for doc_id, words in texts.items()
        for match in matches(phrase, words, slop)
    ]
    phrases_df = table(spark, "phrase_id long, words array<string>", phrases.items())
    assert_rows_equal(find_phrases(index, phrases_df, slop), expected)


def test_handles_edge_case_documents_and_items_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    rng = random.Random(1)
    question = generate_text(rng, 25)
    null_id_text = generate_text(rng, 12)
    items = [
        (1, question),
        (1, question),
        (20, question),
        (3, "Émile, again"),
        (4, ""),
        (5, None),
        (None, null_id_text),
    ]
    question_words = question.split()
    texts = {
        1: f"{generate_text(rng, 30)} {question.upper()}\n{generate_text(rng, 5)}",
        2: " ".join(question_words[:9]),
        3: " -- ".join([*question_words[:5], "slipped", "in", *question_words[5:10]]),
        4: "émile again; Émile AGAIN",
        5: None,
        6: "",
        7: null_id_text,
        2**40: f"{generate_text(rng, 30_000)} {question} {question}",
    }
    result = find_contamination(
        make_edge_case_documents(spark, texts),
        table(spark, "item_id long, text string", items),
    )
    expected = [(doc_id, *report(text, items)) for doc_id, text in texts.items()]
    assert [row[2:4] for row in expected[:4]] == [(25, 0), (0, 0), (0, 12), (2, 0)]
    assert_rows_equal(result.by_document(), expected)


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        make_edge_case_documents(spark, {1: "two words"}),
        table(spark, "item_id long, text string", []),
    )
    assert_rows_equal(result.by_document(), [(1, 2, 0, 0, [], [], False)])


def test_contamination_report_matches_reference_sql(spark):
    data_dir = require_sample_data_dir("sf0.01")
    result = materialize(queries.benchmark_contamination(spark, data_dir), "result")
    assert_leading_columns_match_sql(
        result, data_dir, queries.BENCHMARK_CONTAMINATION_SQL
    )
    assert not result.filter("contaminated").isEmpty()
