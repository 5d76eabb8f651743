"""Snapshots, scratch space and declared schemas."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from broadsheet.schemas import SchemaError
from broadsheet.session import run_concurrently
from broadsheet.sources import scratch, snapshots
from broadsheet.sources.snapshots import Snapshot, next_snapshot
from broadsheet.sources.tables import SiteTables
from tests.support import assert_rows_equal, table

ROWS_SCHEMA = "id long, text string"


def test_snapshot_publishes_tables_atomically(spark, target):
    with next_snapshot(spark, target) as draft:
        draft.replace("first", table(spark, ROWS_SCHEMA, [(1, "a")]))
        draft.append("second", table(spark, ROWS_SCHEMA, []))
        draft.marks["note"] = 3
        assert "first" not in Snapshot(spark, target)
    published = Snapshot(spark, target)
    assert (published.version, published.marks) == (1, {"note": 3})
    assert_rows_equal(published.read("first"), [(1, "a")])
    assert_rows_equal(published.read("second"), [])
    with pytest.raises(LookupError):
        published.read("third")


def test_failed_run_leaves_tables_unchanged(spark, target):
    with next_snapshot(spark, target) as draft:
        draft.append("log", table(spark, ROWS_SCHEMA, [(1, "kept")]))
    with pytest.raises(InterruptedError), next_snapshot(spark, target) as draft:
        draft.append("log", table(spark, ROWS_SCHEMA, [(2, "lost")]))
        raise InterruptedError
    assert_rows_equal(Snapshot(spark, target).read("log"), [(1, "kept")])


def test_readers_are_isolated_from_newer_snapshots(spark, target):
    with next_snapshot(spark, target) as old:
        old.replace("feeds", table(spark, ROWS_SCHEMA, [(1, "old")]))
    with next_snapshot(spark, target) as new:
        new.replace("feeds", table(spark, ROWS_SCHEMA, [(1, "new")]))
    assert_rows_equal(old.read("feeds"), [(1, "old")])
    assert_rows_equal(new.read("feeds"), [(1, "new")])


def test_second_concurrent_writer_fails_to_publish(spark, target):
    first_writer = Snapshot(spark, target)
    second_writer = Snapshot(spark, target)
    first_writer.marks["by"], second_writer.marks["by"] = "faster", "slower"
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert Snapshot(spark, target).marks == {"by": "faster"}


def test_compaction_preserves_rows(spark, target, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGE_WIDTH", 2)
    batches = [
        [(number % 3, f"load {number}"), (10 + number, None)] for number in range(6)
    ]
    for batch in batches:
        with next_snapshot(spark, target) as snapshot:
            snapshot.upsert("state", table(spark, ROWS_SCHEMA, batch), key=["id"])
            snapshot.append("log", table(spark, ROWS_SCHEMA, batch))
    all_rows = [row for batch in batches for row in batch]
    assert_rows_equal(snapshot.read("state"), dict(all_rows).items())
    assert_rows_equal(snapshot.read("log"), all_rows)
    assert_rows_equal(
        snapshot.read("state", needed=table(spark, "id long", [(1,), (1,)])),
        [(1, "load 4")],
    )
    assert len(snapshot.folders("state")) == len(snapshot.folders("log")) == 3


def test_rejects_writes_with_mismatched_key_or_schema(spark, target):
    snapshot = Snapshot(spark, target)
    snapshot.replace("state", table(spark, ROWS_SCHEMA, []), key=["id"])
    with pytest.raises(ValueError, match="key"):
        snapshot.append("state", table(spark, ROWS_SCHEMA, []))
    with pytest.raises(ValueError, match="text"):
        snapshot.upsert("state", spark.range(1), key=["id"])


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        (materialized_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3), "numbers")]
        )
        data_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        shared_dir = Path(urlparse(scratch.shared_folder(spark)).path)
        assert data_file.exists() and shared_dir in data_file.parents
    assert shared_dir.exists() and not data_file.exists()


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.no.such.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.shared_folder(spark)


def test_schema_check_reports_wrong_types_and_missing_columns(
    spark, tmp_path, odd_site
):
    odd_site.check("users", "feedback", "embeddings")
    table(spark, "user_id string", [("1",)]).write.parquet(f"{tmp_path}/users.parquet")
    with pytest.raises(
        SchemaError, match="user_id should be bigint but is string; username .* missing"
    ):
        SiteTables(spark, tmp_path).check("users")


def test_view_reflects_table_updates_in_later_snapshots(spark, target):
    with next_snapshot(spark, target) as first:
        first.append("numbers", spark.range(2))
        first.define("total", "SELECT sum(id) FROM {numbers}")
    with next_snapshot(spark, target) as second:
        second.append("numbers", spark.range(5, 6))
    assert_rows_equal(Snapshot(spark, target).read("total"), [(6,)])
