"""Streaming jobs for corpus ingestion, IDF weights and article detail requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from broadsheet.operators.cards import article_cards, news_detail
from broadsheet.operators.corpus import ENCODINGS, listed_entries
from broadsheet.operators.tfidf import (
    NUM_FEATURES,
    WHITESPACE,
    document_frequencies,
    term_counts,
    idf_from_counts,
)
from broadsheet.plans.ingest import load_entries
from broadsheet.plans.site import start_news
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.sizing import prefilter_by_keys
from broadsheet.sources.snapshots import Snapshot, next_snapshot
from broadsheet.streaming.runner import deduplicate_stream, empty_batch, publish_batches


def stream_ingest_corpus(
    files: DataFrame,
    folders: DataFrame,
    news: DataFrame,
    target: str,
    every: str | None = None,
    encodings: Sequence[str] = ENCODINGS,
) -> StreamingQuery:
    """Append incoming files to `news` and invalid entries to `rejected_files`. IDs never change once written."""
    with next_snapshot(news.sparkSession, target) as snapshot:
        start_news(snapshot, news)

    def ingest_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        load_entries(snapshot, listed_entries(batch, folders), encodings)

    return publish_batches(files, target, "corpus", ingest_batch, every)


def stream_idf_weights(
    news: DataFrame,
    target: str,
    every: str | None = None,
    mode: str = WHITESPACE,
    num_features: int = NUM_FEATURES,
) -> StreamingQuery:
    """Overwrite `bucket_weights` after each micro-batch of articles. The streaming state is one count per bucket."""

    def compute_doc_freqs(articles: DataFrame) -> DataFrame:
        return document_frequencies(
            term_counts(articles.select("news_id", "content"), mode, num_features)
        )

    def write_idf_weights(snapshot: Snapshot, doc_freqs: DataFrame) -> None:
        snapshot.replace("bucket_weights", idf_from_counts(doc_freqs, num_features))

    with next_snapshot(news.sparkSession, target) as snapshot:
        if "bucket_weights" not in snapshot:
            write_idf_weights(snapshot, empty_batch(compute_doc_freqs(news)))
    return publish_batches(
        compute_doc_freqs(news),
        target,
        "weights",
        write_idf_weights,
        every,
        output_mode="complete",
    )


def stream_news_detail(
    requests: DataFrame,
    news: DataFrame,
    reactions: DataFrame,
    target: str,
    every: str | None = None,
    repeats_within: str | None = None,
) -> StreamingQuery:
    """Append one response per article request to `detail_answers`. Counts are computed once, at stream startup."""

    def append_responses(snapshot: Snapshot, batch: DataFrame) -> None:
        articles = snapshot.read("article_cards", needed=batch.select("news_id"))
        snapshot.append(
            "detail_answers",
            news_detail(
                batch,
                articles,
                prefilter_by_keys(reactions, batch.select(*USER_NEWS_KEY)),
            ),
        )

    with next_snapshot(news.sparkSession, target) as snapshot:
        snapshot.replace("article_cards", article_cards(news, reactions))
        if "detail_answers" not in snapshot:
            append_responses(snapshot, empty_batch(requests))
    return publish_batches(
        deduplicate_stream(requests, "request_id", repeats_within),
        target,
        "details",
        append_responses,
        every,
    )
