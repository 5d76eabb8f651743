"""Check that streaming jobs match batch results despite out-of-order rows, duplicates and restarts."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from broadsheet.operators.als import AlsSettings
from broadsheet.operators.feed import paginate
from broadsheet.queries.articles import NEWS_DETAIL_SQL
from broadsheet.queries.feedback import VALIDATE_FEEDBACK_SQL
from broadsheet.queries.text import IDF_WEIGHTS_SQL
from broadsheet.sources.snapshots import Snapshot
from broadsheet.sources.tables import read_stream
from broadsheet.streaming import articles, details
from tests import brute_force
from tests.sites import EDGE_CASE_SITE
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted,
    table,
    write_rows,
)

REACTIONS, COUNTERS, _ = brute_force.replay(EDGE_CASE_SITE)


class StreamHarness:
    """Write input files for a streaming job and restart the job on each `deliver` call."""

    def __init__(self, spark, folder, job, table: str, *static_inputs, **options):
        self.spark = spark
        self.table = table
        self.folder = folder / "inbox"
        self.target = str(folder / "target")
        self.folder.mkdir()
        self.numbers = count()
        self.start = lambda: job(
            read_stream(spark, table, str(self.folder), 1),
            *static_inputs,
            self.target,
            **options,
        )

    def deliver(self, *batches) -> Snapshot:
        for rows in batches:
            write_rows(self.folder / f"{next(self.numbers)}.parquet", self.table, rows)
        self.start().awaitTermination()
        return Snapshot(self.spark, self.target)

    def deliver_in_two_runs(self) -> Snapshot:
        self.deliver(EDGE_CASE_SITE[self.table][::2])
        return self.deliver(EDGE_CASE_SITE[self.table][1::2])


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda *args, **options: StreamHarness(spark, tmp_path, *args, **options)


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Fail the stream after its first micro-batch is published but before Spark commits it, forcing a replay."""
    original_publish = Snapshot.publish

    def publish_and_fail(snapshot: Snapshot) -> None:
        original_publish(snapshot)
        if snapshot.version == 2:
            monkeypatch.setattr(Snapshot, "publish", original_publish)
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Snapshot, "publish", publish_and_fail)


def test_ingested_files_keep_stable_ids(inbox, odd_site):
    harness = inbox(
        articles.stream_ingest_corpus,
        "corpus_files",
        odd_site.corpus_folders,
        odd_site.news,
    )
    initial_news = collect_sorted(
        harness.deliver(EDGE_CASE_SITE["corpus_files"][:9]).read("news"),
        "news_id",
        "path",
    )
    snapshot = harness.deliver(EDGE_CASE_SITE["corpus_files"][5:])
    news = collect_sorted(snapshot.read("news"), "news_id", "path")
    assert set(initial_news) < set(news) and len(dict(news)) == len(news)
    ingested_df = (
        snapshot.read("news")
        .filter(F.isnotnull("path"))
        .select("path", "category", "content", "encoding")
    )
    assert_rows_equal(ingested_df, brute_force.loadable_files(EDGE_CASE_SITE))
    assert collect_sorted(snapshot.read("rejected_files"), "reason") == [
        ("subfolder",),
        ("unreadable",),
    ]


def test_idf_weights_are_idempotent_on_batch_replay(
    inbox, odd_site, stop_after_publishing
):
    harness = inbox(articles.stream_idf_weights, "news")
    with pytest.raises(StreamingQueryException):
        harness.deliver(EDGE_CASE_SITE["news"][:60])
    weights = harness.deliver(EDGE_CASE_SITE["news"][60:]).read("bucket_weights")
    assert_matches_sql(weights.drop("articles"), odd_site.folder, IDF_WEIGHTS_SQL)
    assert set(collect_sorted(weights, "articles")) == {(len(EDGE_CASE_SITE["news"]),)}


@pytest.mark.parametrize("repeats_within", [None, "1 hour"])
def test_detail_requests_are_processed_exactly_once_despite_late_arrival(
    inbox, odd_site, repeats_within
):
    static_inputs = odd_site.news, odd_site.user_clicks
    harness = inbox(
        articles.stream_news_detail,
        "detail_requests",
        *static_inputs,
        repeats_within=repeats_within,
    )
    assert_matches_sql(
        harness.deliver_in_two_runs().read("detail_answers"),
        odd_site.folder,
        NEWS_DETAIL_SQL,
    )


def test_live_details_are_point_in_time_correct_when_either_stream_lags(
    spark, odd_site, tmp_path, target
):
    feedback, requests = (
        sorted(EDGE_CASE_SITE[source], key=lambda row: row[1])
        for source in ("feedback", "detail_requests")
    )
    split_index = len(requests) // 5
    for number, batches in enumerate(
        [
            (feedback[:500], requests[:split_index]),
            (feedback[480:], requests[split_index - 1 :]),
        ]
    ):
        streams = []
        for source, rows in zip(("feedback", "detail_requests"), batches):
            write_rows(tmp_path / source / f"{number}.parquet", source, rows)
            streams.append(read_stream(spark, source, str(tmp_path / source)))
        details.stream_live_detail(
            *streams, odd_site.news, odd_site.user_clicks, target
        ).awaitTermination()
        assert not Snapshot(spark, target).read("detail_answers").isEmpty()
    snapshot = details.flush_pending_rows(spark, target)
    assert_rows_equal(
        snapshot.read("detail_answers"), brute_force.live_details(EDGE_CASE_SITE)
    )
    assert_rows_equal(snapshot.read("counters"), COUNTERS)
