"""Helpers for building test tables and comparing results."""

import json
import math
import os
import tracemalloc
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from broadsheet.operators import skew
from broadsheet.operators.search import exact, matches, tiles
from broadsheet.schemas import SCHEMAS
from broadsheet.sources.tables import literal_table
from tests import brute_force


def require_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if TEST_DATA_DIR is not set."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def lowered_thresholds(spark: SparkSession) -> Iterator[None]:
    """Lower size thresholds so that small inputs exercise the code paths for large, skewed tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "FEWEST_SAMPLED_ROWS", 2)
        patch.setattr(tiles, "BLOCK_ROWS", 16)
        patch.setattr(exact, "FIRST_PASS_ITEMS", 12)
        patch.setattr(matches, "SPARE_COPIES", 2)
        yield


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Write the Spark event log to a new directory. On exit, the yielded list holds the SQL start and task end events."""
    folder.mkdir()
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    listener_class = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = listener_class(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events") as log_file:
        events += (
            json.loads(line)
            for line in log_file
            if "SQLExecutionStart" in line[:99] or "TaskEnd" in line[:99]
        )


def shuffle_write_total(events: list[dict], unit: str = "Records") -> int:
    """Sum the shuffle write `Records` or `Bytes` across all logged tasks."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for metrics in task_metrics
    )


@contextmanager
def executed_plans(
    spark: SparkSession, folder: Path
) -> Iterator[list[tuple[str, str]]]:
    """Capture the job description and physical plan of each query, including writes. The list is populated on exit."""
    plans = []
    with logged_events(spark, folder) as events:
        yield plans
    plans += (
        (event["description"], event["physicalPlanDescription"])
        for event in events
        if "description" in event
    )


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minute)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a site table name or a DDL string."""
    return literal_table(spark, SCHEMAS.get(schema, schema), rows)


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows to a single Parquet file using the schema of the given site table."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_site(folder: Path, tables: dict) -> str:
    """Write all site tables to `folder`. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_site(data_dir: str) -> dict[str, list[tuple]]:
    """Read each site table in `data_dir` as a list of tuples."""
    return {
        name: _to_tuples(
            pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
        )
        for name in SCHEMAS
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | list | dict)
        ]
        return [exact_values, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and comparing floats within `tolerance`."""
    actual_rows = collect_sorted(df)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_approximates(
    df: DataFrame,
    exact_rows: list[tuple],
    query_vectors: dict,
    item_vectors: dict,
    min_score_ratio: float,
) -> None:
    """Assert that (query, item, score, rank) rows are correctly scored and ranked, and reach `min_score_ratio` of the exact total score."""
    actual_rows = collect_sorted(df)
    for query_id, rows in groupby(actual_rows, key=lambda row: row[0]):
        ranked = sorted(rows, key=lambda row: (-round(row[2], 6), row[1]))
        assert [row[3] for row in ranked] == list(
            range(1, len({row[1] for row in ranked[:10]}) + 1)
        )
        assert all(
            _is_close(
                score, float(query_vectors[query_id] @ item_vectors[item_id]), 1e-9
            )
            for _, item_id, score, _ in ranked
        )
    assert sum(max(row[2], 0) for row in actual_rows) >= min_score_ratio * sum(
        max(row[2], 0) for row in exact_rows
    )


def assert_feeds(df: DataFrame, user_ids, texts: dict, counters, reactions) -> dict:
    """Compare feeds to the brute-force reference. Collaborative items vary with training, so they are read from `df` and returned."""
    collaborative = defaultdict(list)
    for user_id, _, news_id in collect_sorted(
        df.where("source = 'collaborative'"), "user_id", "position", "news_id"
    ):
        collaborative[user_id].append(news_id)
    for user_id, news_ids in collaborative.items():
        seen = {news_id for reader_id, news_id, _ in reactions if reader_id == user_id}
        assert seen and len(news_ids) <= 10 and set(news_ids) <= texts.keys() - seen
    assert_rows_equal(
        df, brute_force.feeds(user_ids, texts, counters, reactions, collaborative)
    )
    return collaborative


def get_article_texts(tables: dict) -> dict:
    return {news_id: content for news_id, _, content, _, _ in tables["news"]}


def get_user_ids(tables: dict) -> list[int]:
    return [user_id for user_id, _ in tables["users"]]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, _to_tuples(expected))


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and expected is not None:
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
