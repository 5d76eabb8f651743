from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from broadsheet.llm.sharding import (
    assign_shards,
    ring_nodes,
    ring_position,
    shard_capacities,
    with_shards,
    write_shards,
)
from tests.llm.corpora import make_edge_case_documents
from tests.support import collect_sorted, settings


def check_slots_and_get_shard_sizes(assignments: list[tuple]) -> Counter:
    slots_by_shard = defaultdict(list)
    for _, shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return Counter({shard: len(slots) for shard, slots in slots_by_shard.items()})


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_keys_skip_only_full_shards_on_hash_ring(spark, slack):
    documents = spark.range(1003).toDF("doc_id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = collect_sorted(
            assign_shards(documents, 5, slack=slack, virtual_nodes=3)
        )
    loads = check_slots_and_get_shard_sizes(assignments)
    capacities = shard_capacities(1003, 5, slack)
    assert len(assignments) == 1003 and all(
        loads[shard] <= capacities[shard] for shard in loads
    )

    ring = collect_sorted(ring_nodes(spark, list(range(5)), 3))
    positions = dict(
        collect_sorted(documents.select("doc_id", ring_position(F.col("doc_id"))))
    )
    for doc_id, shard, _, home_shard in assignments:
        start = bisect_left(ring, (positions[doc_id],))
        probe_order = [owner for _, owner in ring[start:] + ring[:start]]
        assert probe_order[0] == home_shard and all(
            loads[skipped] == capacities[skipped]
            for skipped in probe_order[: probe_order.index(shard)]
        )
    assert any(shard != home_shard for _, shard, _, home_shard in assignments)


def test_adding_a_shard_reassigns_few_documents(spark):
    documents = spark.range(9000).toDF("doc_id")
    before, after = (
        dict(collect_sorted(assign_shards(documents, num_shards), "doc_id", "shard"))
        for num_shards in (8, 9)
    )
    assert set(Counter(after.values()).values()) == {1000}
    assert sum(before[doc_id] != shard for doc_id, shard in after.items()) < 1400


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_capacity(
    spark, as_if_large
):
    base_texts = {doc_id: f"pair {doc_id // 2}" for doc_id in range(40)} | {
        40: None,
        41: None,
        42: "",
        43: "long " * 10**5,
    }
    texts = base_texts | {
        doc_id: "hot" if doc_id % 3 == 0 else f"own {doc_id}"
        for doc_id in range(44, 600)
    }
    assignments = collect_sorted(
        assign_shards(make_edge_case_documents(spark, texts), 4, key="text")
    )
    assert [row[0] for row in assignments] == list(texts) and set(
        check_slots_and_get_shard_sizes(assignments).values()
    ) == {150}
    shards_by_text = defaultdict(set)
    for doc_id, shard, _, _ in assignments:
        shards_by_text[texts[doc_id]].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot"
    ]


def test_fewer_documents_than_shards(spark):
    assert collect_sorted(
        assign_shards(spark.range(2).toDF("doc_id"), 8), "shard", "slot"
    ) == [(0, 0), (1, 0)]
    with pytest.raises(ValueError):
        assign_shards(spark.range(2).toDF("doc_id"), 0)


def test_write_shards_writes_all_texts_in_slot_order(spark, tmp_path):
    texts = {doc_id: f"text {doc_id}" for doc_id in range(30)}
    write_shards(
        with_shards(make_edge_case_documents(spark, texts), 3), str(tmp_path / "shards")
    )
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pydict()
        for shard in range(3)
    ]
    assert all(shard["slot"] == list(range(10)) for shard in shards)
    assert {
        doc_id: text
        for shard in shards
        for doc_id, text in zip(shard["doc_id"], shard["text"])
    } == texts


def test_empty_input(spark):
    assert collect_sorted(assign_shards(make_edge_case_documents(spark, {}), 8)) == []
