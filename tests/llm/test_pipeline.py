import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from broadsheet.llm import queries
from broadsheet.sources.scratch import materialize
from tests.llm.corpora import make_edge_case_documents
from tests.support import executed_plans, collect_sorted, require_sample_data_dir

JVM_ONLY_STAGES = ("benchmark_decontamination", "source_mixing", "sharding")


def column(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    return dict(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=[key_col, value_col]
            )
            .to_pydict()
            .values()
        )
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = require_sample_data_dir("sf0.01")
    sample_texts = column(data_dir, "documents", "doc_id", "text")
    labels = column(data_dir, "labels", "doc_id", "toxic")
    # Clean texts contain only numbers, so they match neither the toxicity model nor the benchmark.
    texts = {
        key: " ".join(str(key * 10**6 + position) for position in range(900))
        for key in range(1, 201)
    }
    texts |= {
        300: " ".join(sample_texts[key] for key in labels if labels[key]),
        301: texts[1],
        302: texts[2] + " 7",
        303: "1 2 3 " + column(data_dir, "benchmark", "item_id", "text")[0],
        304: None,
        305: "",
    }
    docs = make_edge_case_documents(spark, texts)
    columns = docs.columns
    remaining_ids = set(texts)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        with executed_plans(spark, tmp_path / name) as plans:
            docs = materialize(stage(spark, docs, data_dir), name)
        forbidden_operators = (
            "CartesianProduct",
            "NestedLoopJoin",
            *(("Python", "Arrow", "ExistingRDD") * (name in JVM_ONLY_STAGES)),
        )
        assert plans and not any(
            operator in plan for _, plan in plans for operator in forbidden_operators
        )
        output_ids = [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        assert len(set(output_ids)) == len(output_ids)
        remaining_ids, removed_by_stage[name] = set(output_ids), remaining_ids - set(
            output_ids
        )

    assert (
        list(removed_by_stage.values())[:3] == [{300}, {301, 302, 305}, {303}]
        and not removed_by_stage["sharding"]
    )
    assert len(remaining_ids) == pytest.approx(120, abs=20)
    shard_sizes = Counter(collect_sorted(docs, "shard")).values()
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) <= 1


def test_empty_tables_produce_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{require_sample_data_dir('sf0.001')}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_shard_report_covers_every_document(spark):
    data_dir = require_sample_data_dir("sf0.001")
    texts = {
        key: text.encode()
        for key, text in column(data_dir, "documents", "doc_id", "text").items()
    }
    report = collect_sorted(queries.document_shards(spark, data_dir))
    assert [row[:4] for row in report] == [
        (key, len(raw) + 1, zlib.crc32(raw), "rows") for key, raw in texts.items()
    ]
    assert len({(texts[row[0]], row[4]) for row in report}) == len(set(texts.values()))
