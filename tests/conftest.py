from collections import Counter

import pytest

from broadsheet.session import build_session
from broadsheet.sources import scratch
from broadsheet.sources.snapshots import Snapshot
from broadsheet.sources.tables import SiteTables
from tests import sites
from tests.support import lowered_thresholds, write_site

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[4,2]", TEST_SPARK_CONF | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_site(spark, tmp_path_factory) -> SiteTables:
    return SiteTables(
        spark, write_site(tmp_path_factory.mktemp("odd"), sites.EDGE_CASE_SITE)
    )


@pytest.fixture(scope="session")
def small_site(spark, tmp_path_factory) -> SiteTables:
    return SiteTables(
        spark, write_site(tmp_path_factory.mktemp("small"), sites.SMALL_SITE)
    )


@pytest.fixture(scope="session")
def wordy_site(spark, tmp_path_factory) -> SiteTables:
    return SiteTables(
        spark, write_site(tmp_path_factory.mktemp("wordy"), sites.wordy())
    )


@pytest.fixture(scope="session")
def empty_site(spark, tmp_path_factory) -> SiteTables:
    return SiteTables(spark, write_site(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def scratch_tables(tmp_path, monkeypatch):
    """Use an isolated scratch directory and return a function that counts its tables by label."""
    scratch_dir = tmp_path / "scratch space"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
    return lambda: Counter(
        path.name.removeprefix("broadsheet-").rpartition("-")[0]
        for path in scratch_dir.glob("*")
    )


@pytest.fixture
def as_if_large(spark):
    with lowered_thresholds(spark):
        yield


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that injects a one-time failure between writing and publishing a given snapshot version."""

    def inject_failure(version: int) -> None:
        original_publish = Snapshot.publish

        def fail_once(snapshot: Snapshot) -> None:
            if snapshot.version + 1 == version:
                monkeypatch.setattr(Snapshot, "publish", original_publish)
                raise InterruptedError("stopped by the test")
            original_publish(snapshot)

        monkeypatch.setattr(Snapshot, "publish", fail_once)

    return inject_failure
