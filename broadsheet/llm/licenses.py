"""Detect license texts and notices in documents by template matching, in a single pass without shuffling the text."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from broadsheet.llm.license_templates import TEMPLATES, LicenseTemplate
from broadsheet.llm.tables import select_document_texts
from broadsheet.llm.token_automaton import TokenAutomaton
from broadsheet.llm.words import split_words

# Confidence that a document is covered by the matched license, for each kind of match.
CONFIDENCE_BY_KIND = {"phrase": 0.5, "notice": 0.9, "text": 1.0}

_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "label": pa.string(),
        "kind": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))]
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan the full text of each document and return `doc_id, n_words, matches, labels, score`.

    A template matches when all its mandatory words match exactly, regardless of its optional and replaceable regions.
    `matches` is a sorted array of `first_word, last_word, label, kind` with zero-based word positions; matches from
    different templates may overlap. `labels` holds their sorted distinct labels, and `score` is their highest
    `CONFIDENCE_BY_KIND` value, or 0 if there are none. Null and empty texts have no words. See `broadsheet.llm.tables`
    for how malformed documents are handled. Empty input returns no rows.
    """
    automata = [
        (TokenAutomaton(markup), label, kind) for label, kind, markup in templates
    ]
    mandatory_words = frozenset(
        word for automaton, _, _ in automata for word in automaton.mandatory
    )

    def scan_text(text: bytes | None) -> tuple[int, list[tuple]]:
        words = split_words(text)
        present_words = mandatory_words.intersection(words)
        candidates = (
            entry for entry in automata if entry[0].mandatory <= present_words
        )
        matches = (
            (*span, label, kind)
            for automaton, label, kind in candidates
            for span in automaton.find(words)
        )
        return len(words), sorted(matches)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batch: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in batch], _SCAN_RESULT_TYPE)

    scanned = select_document_texts(documents).select(
        "doc_id", scan(F.col("text").cast("binary")).alias("scan")
    )
    confidences = (
        F.when(F.array_contains("matches.kind", kind), value)
        for kind, value in CONFIDENCE_BY_KIND.items()
    )
    return scanned.select("doc_id", "scan.*").withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.greatest(F.lit(0.0), *confidences),
        }
    )
