"""Remove duplicate passages from a corpus by hashing sliding windows of sentences (spans)."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from broadsheet.llm.tables import select_document_texts
from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize

# A sentence ends at a line break, a full-width terminator, or a terminator followed by whitespace. Trailing closing
# quotes, brackets and whitespace are included in the sentence.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？]+[”’」』）]*\s*|\n\s*""")

# Spans are identified by a 96-bit hash, so a collision is unlikely even among a trillion spans.
_DIGEST_DTYPE = np.dtype(
    {"names": ["hash", "check"], "formats": ["<i8", "<i4"], "itemsize": 16}
)
_SPAN_SCHEMA = "hash long, check int, doc_id long, first int, stop int, again boolean"
_REMOVED_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_CLEANED_SCHEMA = "doc_id long, text string, n_removed_sentences long, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define which sequences of consecutive sentences form spans.

    A span of `sentences` sentences starts at every sentence. It is extended until it has `fewest_words` words, because
    a few short sentences can repeat by chance. A sequence with fewer sentences also forms a span once it has
    `enough_words` words, so that passages of one or two long sentences are not missed.
    """

    sentences: int = 3
    fewest_words: int = 12
    enough_words: int = 30

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.fewest_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence and a word, and enough_words must be at least fewest_words"
            )

    def spans(self, word_counts: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the half-open sentence index range of each span, given the word count of each sentence."""
        prefix_sums = [0, *accumulate(word_counts)]
        for start in range(len(word_counts)):
            for stop in range(start + 1, len(prefix_sums)):
                n_words = prefix_sums[stop] - prefix_sums[start]
                if stop - start >= self.sentences and n_words >= self.fewest_words:
                    yield start, stop
                    break
                if n_words >= self.enough_words:
                    yield start, stop


def sentence_bounds(text: str | None) -> list[int]:
    """Return each sentence's start offset, followed by the last one's end offset. Null or blank text returns `[]`."""
    if not text or text.isspace():
        return []
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END.finditer(text, start))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove all sentences in duplicate spans, keeping the first occurrence by `doc_id` and then by position.

    Spans are compared by their words, ignoring case and whitespace. Returns one row per document with `doc_id`, the
    remaining `text`, `n_removed_sentences`, and `removed`: the zero-based, end-exclusive character ranges removed from
    the original. All other text is preserved. A later duplicate of an entire text becomes empty; null, empty and
    too-short texts are unchanged. Invalid UTF-8 bytes become replacement characters. Empty input returns no rows.
    See `broadsheet.llm.tables` for the handling of null and duplicate ids.

    Only hashes are compared across documents. They are partially aggregated before the shuffle and joined with
    salting, so a passage may appear in any fraction of the corpus.
    """
    texts = select_document_texts(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    spans = materialize(
        texts.mapInArrow(lambda batches: _hash_spans(batches, rule), _SPAN_SCHEMA),
        "sentence-spans",
    )
    doc_id_ranges = spans.groupBy("hash", "check").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared_spans = materialize(
        doc_id_ranges.filter("first_doc < last_doc").drop("last_doc"), "shared-spans"
    )
    cross_doc_duplicates = skew_join(spans, shared_spans, ["hash", "check"]).filter(
        "doc_id > first_doc"
    )
    duplicates = cross_doc_duplicates.drop("first_doc").unionByName(
        spans.filter("again")
    )
    removals = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.array("first", "stop")).alias("cuts")
    )
    return texts.join(removals.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, _CLEANED_SCHEMA
    )


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span. `again` flags spans that already occurred earlier in the same document."""
    for batch in batches:
        for offset in range(0, len(batch), 256):
            digests, span_rows = [], []
            for row in batch.slice(offset, 256).to_pylist():
                seen = set()
                for start, stop, digest in _span_digests(row["text"], rule):
                    digests.append(digest)
                    span_rows.append((row["doc_id"], start, stop, digest in seen))
                    seen.add(digest)
            if span_rows:
                hashes = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
                doc_ids, starts, stops, duplicate_flags = zip(*span_rows)
                yield pa.record_batch(
                    {
                        "hash": hashes["hash"],
                        "check": hashes["check"],
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "first": pa.array(starts, pa.int32()),
                        "stop": pa.array(stops, pa.int32()),
                        "again": pa.array(duplicate_flags, pa.bool_()),
                    }
                )


def _span_digests(text: str | None, rule: SpanRule) -> Iterator[tuple[int, int, bytes]]:
    tokenized = [
        text[start:end].lower().split()
        for start, end in pairwise(sentence_bounds(text))
    ]
    sentences = [" ".join(words).encode() for words in tokenized]
    for start, stop in rule.spans([len(words) for words in tokenized]):
        yield start, stop, xxh3_128_digest(b" ".join(sentences[start:stop]))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), 1024):
            rows = batch.slice(offset, 1024)
            cleaned_texts, counts, removed_ranges = zip(
                *map(_remove_spans, rows["text"].to_pylist(), rows["cuts"].to_pylist())
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text": pa.array(cleaned_texts, rows["text"].type),
                    "n_removed_sentences": pa.array(counts, pa.int64()),
                    "removed": pa.array(removed_ranges, _REMOVED_RANGES_TYPE),
                }
            )


def _remove_spans(
    text: str | None, spans: list[list[int]] | None
) -> tuple[str | None, int, list[tuple[int, int]]]:
    """Return the text with `spans` removed, the number of removed sentences, and their character ranges."""
    if not spans:
        return text, 0, []
    merged_spans: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], stop)
        else:
            merged_spans.append([start, stop])
    bounds = sentence_bounds(text)
    removed_ranges = [(bounds[start], bounds[stop]) for start, stop in merged_spans]
    offsets = [
        0,
        *(offset for char_range in removed_ranges for offset in char_range),
        len(text),
    ]
    cleaned_text = "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return (
        cleaned_text,
        sum(stop - start for start, stop in merged_spans),
        removed_ranges,
    )
