import random
import re

import pytest
from xxhash import xxh64_intdigest

from broadsheet.llm import queries, simhash
from broadsheet.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpora import make_edge_case_documents, generate_text
from tests.support import (
    assert_rows_equal,
    collect_sorted,
    require_sample_data_dir,
    settings,
    table,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple]:
    """Return (id, fingerprint, minimum id in its connected component) rows using all-pairs Hamming distance."""
    cluster_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node], node_bits = root, fingerprints[node]
                stack += [
                    doc_id
                    for doc_id, bits in fingerprints.items()
                    if (bits ^ node_bits).bit_count() <= max_distance
                ]
    return [
        (doc_id, to_signed_int64(bits), cluster_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


@pytest.mark.parametrize("distance, block_size", [(4, 1024), (4, 3), (1, 5), (7, 8)])
def test_group_fingerprints_matches_brute_force(
    spark, monkeypatch, distance, block_size
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", block_size)
    rng = random.Random(block_size)

    def flip_bits(bits: int, count: int, positions=range(64)) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    boundary_hashes = [
        flip_bits(bits, distance + i % 2) for i, bits in enumerate(base_hashes)
    ]
    hot_bucket_hashes = [
        flip_bits(base_hashes[2], rng.randrange(12), range(20)) for _ in range(150)
    ]
    all_hashes = base_hashes + boundary_hashes + hot_bucket_hashes
    fingerprints = dict(enumerate(rng.sample(all_hashes, len(all_hashes))))
    fingerprints_df = table(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
    )
    assert_rows_equal(
        simhash.group_fingerprints(fingerprints_df, distance),
        brute_force_clusters(fingerprints, distance),
    )


def test_find_near_duplicates_handles_edge_cases(spark, as_if_large):
    rng = random.Random(2)
    article = generate_text(rng, 600)
    long_text = generate_text(rng, 20_000)
    texts = {
        9: article,
        8: article.upper(),
        7: article + " Edited.",
        6: None,
        5: "",
        4: " \t\n",
    }
    texts |= {
        3: "One two",
        2: "É\xa0a",
        1: long_text,
        2**40: "Then " + long_text,
        10: "a b c d e",
        11: "é\xa0a",
    }
    expected = brute_force_clusters(
        {doc_id: fingerprint(text) for doc_id, text in texts.items()}, 4
    )
    assert [row[2] for row in expected] == [7, 7, 7, 4, 4, 4, 3, 2, 1, 1, 10, 11]
    assert_rows_equal(
        simhash.find_near_duplicates(make_edge_case_documents(spark, texts)), expected
    )


def test_connected_components_handles_long_chains_across_partitions(spark):
    shuffled = random.Random(3).sample(range(1000, 1060), 60)
    edges = [
        (max(pair), min(pair))
        for chain in (range(60), shuffled)
        for pair in zip(chain, chain[1:])
    ]
    with settings(spark, NO_COALESCE_CONF):
        components = connected_components(table(spark, EDGE_SCHEMA, edges))
    assert_rows_equal(
        components,
        [(node, root) for root in (0, 1000) for node in range(root + 1, root + 60)],
    )


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark):
    data_dir = require_sample_data_dir("sf0.01")
    texts = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    clusters = brute_force_clusters(
        {doc_id: fingerprint(text) for doc_id, text in texts}, 4
    )
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in clusters)
    expected = [
        (doc_id, f"{bits % 2**64:016x}", cluster_id)
        for doc_id, bits, cluster_id in clusters
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)
