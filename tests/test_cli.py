import pytest

from broadsheet.cli import main
from broadsheet.operators.feed import paginate
from broadsheet.sources.snapshots import Snapshot
from tests import brute_force
from tests.sites import EDGE_CASE_SITE, SMALL_SITE
from tests.support import (
    assert_rows_equal,
    timestamp_at_minute,
    collect_sorted,
    write_rows,
    write_site,
)


def test_commands_read_previously_published_outputs(spark, tmp_path, target):
    tables = SMALL_SITE | {
        "corpus_folders": [("art1",)],
        "corpus_files": [("art1/a.txt", timestamp_at_minute(0), b"museum closes")],
        "feed_requests": [(1, timestamp_at_minute(0), 4, None)],
        "detail_requests": [(1, timestamp_at_minute(0), 1, 3)],
    }
    path_args = ["--data", write_site(tmp_path, tables), "--target", target]
    for command in (
        "apply-feedback",
        "ingest",
        "train --rank 2 --iterations 1",
        "publish-feeds --sources popular",
    ):
        main([*command.split(), *path_args])
    main(["serve", *path_args])
    main(["export-cards", *path_args])

    snapshot = Snapshot(spark, target)
    cold_start_feed = paginate(snapshot.read("feeds")).filter("user_id = 4")
    assert [
        news_id for _, news_id in collect_sorted(cold_start_feed, "position", "news_id")
    ] == [1, 3, 2, 4, 5, 6, 7, 8, 9]
    assert tuple(snapshot.read("feed_answers").first().cards[0]) == (
        1,
        "体育",
        "team wins match",
        2,
        2,
        0,
        0,
        0,
    )
    assert snapshot.read("viewer_cards").first().card.hated == 1
    assert collect_sorted(snapshot.read("user_factors"), "id", "ratings") == [
        (1, 2),
        (2, 3),
        (3, 2),
    ]


def test_stream_and_report(spark, small_site, tmp_path, target):
    write_rows(tmp_path / "inbox" / "calls.parquet", "feedback", SMALL_SITE["feedback"])
    path_args = ["--data", small_site.folder, "--target", target]
    main(["stream", "news-stats", "--inbox", str(tmp_path / "inbox"), *path_args])
    main(["report", "news_stats", *path_args])
    snapshot = Snapshot(spark, target)
    for counts in (
        snapshot.read("counters"),
        snapshot.read("news_stats").drop("score"),
    ):
        assert_rows_equal(counts, brute_force.replay(SMALL_SITE)[1])


def test_unknown_report_raises_usage_error(target):
    with pytest.raises(SystemExit):
        main(["report", "horoscope", "--data", target, "--target", target])
