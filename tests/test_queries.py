"""Check queries against their reference SQL, where one exists, and verify that all queries handle empty tables."""

import sys
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.cli import get_reports
from broadsheet.sources.scratch import materialize
from broadsheet.sources.snapshots import next_snapshot
from tests.support import (
    assert_matches_sql,
    executed_plans,
    lowered_thresholds,
    require_sample_data_dir,
    settings,
)

QUERIES = get_reports()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
PLAN_CHECKED_QUERIES = [*REFERENCE_SQL, "attribute_feed_clicks"]
EMPTY_INPUT_ROW_COUNTS = {"idf_weights": 1000, "tune_als": 6}


class QueryResult(NamedTuple):
    rows: DataFrame
    plan: str


def run_queries(spark, names, data_dir: str) -> dict[str, Future]:
    """Return a future for each query. Queries run concurrently because planning dominates runtime at this size."""

    def run_query(name: str) -> QueryResult:
        spark.sparkContext.setJobDescription(name)
        result = QUERIES[name](spark, data_dir)
        return QueryResult(
            materialize(result, "result"),
            result._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def on_sample_tables(spark):
    return run_queries(spark, REFERENCE_SQL, require_sample_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd_run(spark, odd_site, tmp_path_factory):
    """Run the queries on edge-case data and return their futures along with all executed plans."""
    with lowered_thresholds(spark), settings(
        spark, {"spark.sql.crossJoin.enabled": "false"}
    ):
        with executed_plans(spark, tmp_path_factory.mktemp("plans") / "log") as plans:
            return run_queries(spark, PLAN_CHECKED_QUERIES, odd_site.folder), plans


@pytest.fixture(scope="module")
def on_odd_rows(odd_run):
    return odd_run[0]


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_site):
    return run_queries(spark, QUERIES, empty_site.folder)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    assert_matches_sql(
        on_sample_tables[name].result().rows,
        require_sample_data_dir("sf0.001"),
        REFERENCE_SQL[name],
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(on_odd_rows, odd_site, name):
    assert_matches_sql(
        on_odd_rows[name].result().rows, odd_site.folder, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(on_empty_tables, name):
    assert len(
        on_empty_tables[name].result().rows.collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def find_expensive_operators(plans) -> set[str]:
    operators = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    return {operator for operator in operators for plan in plans if operator in plan}


@pytest.mark.parametrize("name", PLAN_CHECKED_QUERIES)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(odd_run, name):
    futures, plans = odd_run
    futures[name].result()
    query_plans = [plan for description, plan in plans if description == name]
    assert query_plans and not find_expensive_operators(query_plans)


def test_detects_expensive_operators_in_snapshot_writes(spark, target, tmp_path):
    with executed_plans(spark, tmp_path / "log") as plans, next_snapshot(
        spark, target
    ) as snapshot:
        pairs = spark.range(2).crossJoin(spark.range(2).toDF("other"))
        snapshot.replace(
            "pairs", pairs.withColumn("name", F.udf(str, useArrow=False)("id"))
        ).collect()
    assert find_expensive_operators([plan for _, plan in plans]) == {
        "NestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.mark.parametrize(
    "name", ["news_stats", "top_popular", "category_engagement", "news_detail_as_of"]
)
def test_count_queries_prune_content_column(on_sample_tables, name):
    assert "content" not in on_sample_tables[name].result().plan
