import numpy as np
import pyarrow as pa
import pytest

from broadsheet.functions.vectors import from_array
from broadsheet.operators.search import (
    approximate,
    exact,
    kernels,
    matches,
    mutual_matches,
    outlines,
    search_report,
    tiles,
    top_matches,
)
from broadsheet.sources.locations import Location
from broadsheet.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_approximates,
    assert_rows_equal,
    sort_rows,
    logged_events,
    collect_sorted,
    shuffle_write_total,
    table,
    measure_peak_memory,
)


def vectors(spark, id_col: str, vectors_by_id: dict):
    df = table(
        spark,
        f"{id_col} long, values array<double>",
        [(key, list(vector)) for key, vector in vectors_by_id.items()],
    )
    return df.select(id_col, from_array("values").alias("vector"))


def search(
    spark,
    queries: dict,
    items: dict,
    k: int,
    positive_only=False,
    excluded=None,
    quality=None,
):
    excluded_df = (
        None
        if excluded is None
        else table(spark, "query_id long, item_id long", excluded)
    )
    input_dfs = vectors(spark, "query_id", queries), vectors(spark, "item_id", items)
    return top_matches(*input_dfs, k, positive_only, excluded_df, quality)


def make_edge_case_vectors(count: int, seed: int) -> dict:
    """Generate vectors with widely varying norms, zeros, duplicates, and near-duplicates that tie only after rounding."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(count, 5)) * 10.0 ** rng.integers(-5, 3, size=(count, 1))
    rows[1] *= 300 / np.linalg.norm(rows[1])
    rows[::3] = rows[1]
    rows[::7] = rows[1] + rng.normal(size=rows[::7].shape) * 1e-13
    rows[::11] = 0
    return dict(zip((rng.permutation(count) * 2**33 - 5).tolist(), rows))


@pytest.mark.parametrize("positive_only", [False, True])
@pytest.mark.parametrize("excluding", [False, True])
def test_exact_search_matches_brute_force(spark, as_if_large, positive_only, excluding):
    queries = make_edge_case_vectors(40, seed=1)
    items = make_edge_case_vectors(90, seed=2)
    rng = np.random.default_rng(3)
    exclusion_rates = dict(
        zip(queries, rng.choice([0, 0.1, 0.6, 0.95, 1], len(queries)))
    )
    excluded = {
        (query, item)
        for query in queries
        for item in items
        if rng.random() < exclusion_rates[query] * excluding
    }
    actual = search(
        spark, queries, items, 4, positive_only, excluded if excluding else None
    )
    assert_rows_equal(
        actual, brute_force.top_matches(queries, items, 4, positive_only, excluded)
    )


@pytest.mark.parametrize("count, block_rows", [(90, 16), (12, 1)])
def test_self_search_matches_brute_force(spark, monkeypatch, count, block_rows):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", block_rows)
    items = {
        key: row / (np.linalg.norm(row) or 1)
        for key, row in make_edge_case_vectors(count, seed=6).items()
    }
    assert_rows_equal(
        mutual_matches(vectors(spark, "item_id", items), 4),
        brute_force.top_matches(items, items, 4, True),
    )


def test_diagonal_tile_scores_pairs_in_both_directions(monkeypatch):
    monkeypatch.setattr(kernels, "_STEP_ROWS", 7)
    items = {key: [np.cos(key), np.sin(key)] for key in range(30)}
    rows = [
        {
            "query_id": key,
            "item_ids": [key],
            "side": 0,
            "vector": {"size": 2, "indices": [0, 1], "values": values},
        }
        for key, values in items.items()
    ]
    top_k = kernels.bidirectional_top_k(pa.Table.from_pylist(rows), 3, 6).to_pylist()
    expected = brute_force.top_matches(items, items, 3, True)
    assert sort_rows((row["query_id"], *row["item_ids"]) for row in top_k) == sort_rows(
        row[:2] for row in expected
    )


def test_fewer_items_than_k(spark):
    assert_rows_equal(
        search(spark, {1: [1.0]}, {5: [-2.0], 6: [0.0]}, 10),
        [(1, 6, 0.0, 1), (1, 5, -2.0, 2)],
    )


def test_low_norm_items_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(exact, "FIRST_PASS_ITEMS", 3)
    query_counts, score_tiles = [], exact.score_tiles
    monkeypatch.setattr(
        exact,
        "score_tiles",
        lambda *args: query_counts.append(args[0].count()) or score_tiles(*args),
    )
    items = {i: [(10.0 if i < 3 else 0.1) + i / 1000, 0.0] for i in range(50)}
    queries = {1: [1.0, 0.0], 2: [2.0, 0.1], 3: [-1.0, 0.0]}
    assert_rows_equal(
        search(spark, queries, items, 2), brute_force.top_matches(queries, items, 2)
    )
    assert query_counts == [3, 1]


def test_vectors_are_deduplicated_before_search(spark, monkeypatch):
    input_sizes = []
    exact_scores = matches.exact_scores

    def exact_scores_spy(queries, items, options):
        input_sizes.append((queries.count(), items.count()))
        return exact_scores(queries, items, options)

    monkeypatch.setattr(matches, "exact_scores", exact_scores_spy)
    duplicates = dict.fromkeys(range(2000), [1.0, 2.0])
    assert search(spark, duplicates, duplicates, 3).count() == 6000
    excluded = {(1, item) for item in range(1990)}
    actual = search(spark, {1: [1.0, 0.0]}, duplicates, 3, excluded=excluded)
    assert collect_sorted(actual, "item_id") == [(1990,), (1991,), (1992,)]
    assert input_sizes == [(1, 3), (1, 3 + matches.SPARE_COPIES + 3)]


def top_k_in_tile(queries: dict, items: dict, k: int) -> list[tuple]:
    """Score one tile without Spark, with the items split across three cells that every query probes."""
    vector_type = pa.struct(
        {
            "size": pa.int32(),
            "indices": pa.list_(pa.int32()),
            "values": pa.list_(pa.float64()),
        }
    )
    id_fields = {"query_id": pa.int64(), "item_id": pa.int64()}
    schema = pa.schema(
        {
            **id_fields,
            "vector": vector_type,
            "cell": pa.int32(),
            "cells": pa.list_(pa.int32()),
        }
    )

    def make_block(id_col: str, vectors_by_id: dict) -> pa.Table:
        rows = [
            {
                id_col: key,
                "vector": {"size": len(values), "values": values},
                "cell": key % 3 - 1,
                "cells": [1, -1, 0],
            }
            for key, values in vectors_by_id.items()
        ]
        return pa.Table.from_batches(
            [pa.RecordBatch.from_pylist([row], schema) for row in rows], schema
        )

    top_k = (
        kernels.Tile(
            make_block("query_id", queries), make_block("item_id", items), k, False, 6
        )
        .best()
        .to_pydict()
    )
    return sort_rows(zip(top_k["query_id"], top_k["item_id"]))


def test_tile_with_many_ties_compacts_shortlist_incrementally(monkeypatch):
    monkeypatch.setattr(kernels, "LONGEST_SHORTLIST", 10)
    rng = np.random.default_rng(4)
    queries, items = (
        dict(enumerate(rng.normal(size=(count, 3)) * 1e-3)) for count in (9, 60)
    )
    assert top_k_in_tile(queries, items, 5) == sort_rows(
        row[:2] for row in brute_force.top_matches(queries, items, 5)
    )


def test_handles_empty_blocks_from_hash_partitioning(spark, monkeypatch):
    assert top_k_in_tile({}, {1: [1.0]}, 5) == top_k_in_tile({1: [1.0]}, {}, 5) == []
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 1)
    items = {i: [np.cos(i), np.sin(i)] for i in range(8)}
    assert_rows_equal(
        search(spark, items, items, 3), brute_force.top_matches(items, items, 3)
    )


@pytest.mark.parametrize(
    ("spread", "most_visited"),
    [(0.2, 0.1), (100.0, 0.3)],
    ids=["clustered", "shapeless"],
)
def test_approximate_search_adapts_probe_count_to_data(spark, spread, most_visited):
    rng = np.random.default_rng(5)
    topics = rng.normal(size=(30, 24))
    queries, items = (
        dict(
            enumerate(
                topics[rng.integers(30, size=count)]
                + spread * rng.normal(size=(count, 24))
            )
        )
        for count in (500, 1600)
    )
    actual = search(spark, queries, items, 10, quality=0.93)
    assert_approximates(
        actual, brute_force.top_matches(queries, items, 10), queries, items, 0.9
    )
    report = search_report(actual)
    assert (
        report["clusters_visited"] <= most_visited * report["clusters"]
        and report["measured_quality"] >= 0.93
    )


@pytest.mark.parametrize(
    "items",
    [{7: [0.0, 0.0]}, dict.fromkeys(range(30), [1.0, 1.0])],
    ids=["zero", "copies"],
)
def test_approximate_search_returns_matches_for_every_query(spark, items):
    actual = search(
        spark, {1: [1.0, 0.0], 2: [-1.0, -1.0], 3: [0.0, 0.0]}, items, 10, quality=0.9
    )
    assert set(collect_sorted(actual, "query_id")) == {(1,), (2,), (3,)}


@pytest.mark.parametrize(
    "options", [{"k": 0}, {"k": 1, "quality": 0.0}, {"k": 1, "quality": 1.5}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        search(spark, {}, {}, **options)


def random_unit_vectors(count: int, dim: int, seed: int) -> dict:
    rows = np.random.default_rng(seed).normal(size=(count, dim))
    return dict(enumerate(rows / np.linalg.norm(rows, axis=1, keepdims=True)))


def test_exact_search_shuffle_scales_linearly(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 32)
    shuffle_totals = []
    for count in (64, 256):
        queries, items = random_unit_vectors(count, 6, seed=7), random_unit_vectors(
            count, 6, seed=8
        )
        excluded = {row[:2] for row in brute_force.top_matches(queries, items, 1)}
        with logged_events(spark, tmp_path / str(count)) as events:
            actual = search(spark, queries, items, 3, True, excluded)
            assert_rows_equal(
                actual, brute_force.top_matches(queries, items, 3, True, excluded)
            )
        shuffle_totals.append(shuffle_write_total(events))
    assert shuffle_totals[1] <= 4.2 * shuffle_totals[0]


def test_search_works_on_spark_only_file_system(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(
        Location, "uri", lambda location: f"unknown://host/{location.path}"
    )
    queries = random_unit_vectors(20, 6, seed=7)
    items = random_unit_vectors(40, 6, seed=8)
    excluded = {row[:2] for row in brute_force.top_matches(queries, items, 2)}
    actual = search(spark, queries, items, 3, True, excluded)
    assert_rows_equal(
        actual, brute_force.top_matches(queries, items, 3, True, excluded)
    )
    assert_rows_equal(
        mutual_matches(vectors(spark, "item_id", items), 3),
        brute_force.top_matches(items, items, 3, True),
    )


def test_scores_below_threshold_are_not_ranked(monkeypatch):
    monkeypatch.setattr(kernels, "_STEP_ROWS", 50)
    ranked_counts, partition = [], np.partition

    def partition_spy(scores, *args, **kwargs):
        ranked_counts.append(scores.size)
        return partition(scores, *args, **kwargs)

    items = random_unit_vectors(600, 4, seed=9)
    rows = [
        {
            "query_id": key,
            "item_ids": [key],
            "side": 0,
            "vector": {"size": 4, "indices": [0, 1, 2, 3], "values": vector},
        }
        for key, vector in items.items()
    ]
    expected = brute_force.top_matches(items, items, 3, True)
    monkeypatch.setattr(np, "partition", partition_spy)
    top_k = kernels.bidirectional_top_k(pa.Table.from_pylist(rows), 3, 6).to_pylist()
    assert sort_rows((row["query_id"], *row["item_ids"]) for row in top_k) == sort_rows(
        row[:2] for row in expected
    )
    assert sum(ranked_counts) < len(items) ** 2 / 4


def test_self_search_does_not_shuffle_vectors_per_tile(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    items = random_unit_vectors(128, 1000, seed=10)
    with logged_events(spark, tmp_path / "log") as events:
        assert_rows_equal(
            mutual_matches(vectors(spark, "item_id", items), 3),
            brute_force.top_matches(items, items, 3, True),
        )
    assert shuffle_write_total(events, "Bytes") < 4 * sum(
        vector.nbytes for vector in items.values()
    )


def make_sparse_column(count: int, dim: int) -> pa.StructArray:
    offsets = np.arange(count + 1, dtype=np.int32) * dim
    indices = pa.ListArray.from_arrays(
        offsets, np.tile(np.arange(dim, dtype=np.int32), count)
    )
    values = pa.ListArray.from_arrays(offsets, np.repeat(np.arange(count) + 1.0, dim))
    return pa.StructArray.from_arrays(
        [np.full(count, dim, np.int32), indices, values], ["size", "indices", "values"]
    )


def test_high_dimensional_means_use_less_memory_than_input_batch():
    columns = {
        "key": np.arange(4000) // 1000,
        "weight": np.ones(4000),
        "vector": make_sparse_column(4000, 1000),
    }
    batch = pa.record_batch(columns)
    means, peak = measure_peak_memory(
        lambda: pa.Table.from_batches(kernels.running_means(iter([batch])))
    )
    actual = [row["vector"]["values"] for row in means.to_pylist()]
    np.testing.assert_allclose(
        actual, [[500.5 + 1000 * key] * 1000 for key in range(4)], rtol=1e-12
    )
    assert peak < batch.nbytes / 2


def test_densifying_block_has_low_memory_overhead():
    column = make_sparse_column(32_768, 100)
    matrix, peak = measure_peak_memory(
        lambda: kernels.VectorBlock(column).dense(dtype=np.float32, unit=True)
    )
    np.testing.assert_allclose(matrix, 0.1, rtol=1e-6)
    assert peak < 1.5 * matrix.nbytes


def test_high_dimensional_dot_products_use_bounded_memory():
    block = kernels.VectorBlock(make_sparse_column(10, 1000))
    pair_indices = np.arange(5000) % 10
    scores, peak = measure_peak_memory(
        lambda: block.dot(pair_indices, np.ones((10, 1000)), pair_indices)
    )
    assert scores.tolist() == (1000.0 * (pair_indices + 1)).tolist()
    assert peak < 16 * 2**20


@pytest.mark.parametrize("readable", [True, False])
def test_cell_assignment_avoids_shuffle_when_tasks_can_read_centroids(
    spark, monkeypatch, tmp_path, readable
):
    monkeypatch.setattr(approximate, "readable_in_tasks", lambda _: readable)
    monkeypatch.setattr(approximate, "_CENTRES_PER_BLOCK", 7)
    queries = random_unit_vectors(30, 6, seed=11)
    centroids = random_unit_vectors(20, 6, seed=12)
    centroids_df = materialize(
        vectors(spark, "cell", centroids).selectExpr("int(cell) AS cell", "vector"),
        "centres",
    )
    with logged_events(spark, tmp_path / "log") as events:
        assigned_df = approximate._assign_nearest_cells(
            vectors(spark, "query_id", queries), centroids_df, 3
        )
        expected = [
            (key, rank - 1, cell)
            for key, cell, _, rank in brute_force.top_matches(queries, centroids, 3)
        ]
        assert_rows_equal(
            assigned_df.selectExpr("query_id", "posexplode(cells)"), expected
        )
    assert (shuffle_write_total(events) == 0) == readable


def test_lazily_densified_queries_match_brute_force(monkeypatch):
    monkeypatch.setattr(kernels, "_HELD_CELLS", 0)
    monkeypatch.setattr(kernels, "_STEP_ENTRIES", 12)
    queries = make_edge_case_vectors(40, seed=1)
    items = make_edge_case_vectors(90, seed=2)
    assert top_k_in_tile(queries, items, 5) == sort_rows(
        row[:2] for row in brute_force.top_matches(queries, items, 5)
    )


def make_vector_block(id_col: str, vectors_by_id: dict, **constants) -> pa.Table:
    sparse_vectors = [
        {
            "size": len(values),
            "indices": np.flatnonzero(values),
            "values": values[values != 0],
        }
        for values in vectors_by_id.values()
    ]
    constant_columns = {
        column: [value] * len(vectors_by_id) for column, value in constants.items()
    }
    return pa.table(
        {id_col: list(vectors_by_id), "vector": sparse_vectors, **constant_columns}
    )


def search_in_blocks(
    monkeypatch, queries: dict, items: dict, k: int, excluded=(), **columns
) -> tuple[list, int]:
    """Return the top-k matches for one query block and the number of pairs scored."""
    pair_counts = []
    offer = kernels.Shortlist.offer
    offer_pairs = kernels.Shortlist.offer_pairs

    def spy_on(method):
        return lambda *args: pair_counts.append(args[-1].size) or method(*args)

    monkeypatch.setattr(kernels.Shortlist, "offer", spy_on(offer))
    monkeypatch.setattr(kernels.Shortlist, "offer_pairs", spy_on(offer_pairs))
    excluded_table = pa.table(
        list(np.array(list(excluded), int).reshape(-1, 2).T),
        names=["query_id", "item_id"],
    )
    query_block = kernels.QueryBlock(
        make_vector_block("query_id", queries, cells=[0], **columns),
        excluded_table,
        k,
        False,
        6,
    )
    item_block = make_vector_block("item_id", items, cell=0)
    top_k = query_block.best(
        [item_block[: len(items) // 2], item_block[len(items) // 2 :]]
    ).to_pydict()
    return sort_rows(zip(top_k["query_id"], top_k["item_id"])), sum(pair_counts)


@pytest.mark.parametrize("held_cells", [0, 2**22])
def test_dissimilar_sparse_vectors_are_pruned_before_scoring(monkeypatch, held_cells):
    monkeypatch.setattr(kernels, "_STEP_ROWS", 151)
    monkeypatch.setattr(kernels, "_HELD_CELLS", held_cells)
    rng = np.random.default_rng(13)
    topics = rng.normal(size=(40, 200)) * (rng.random((40, 200)) < 0.08)
    rows = topics[np.arange(1900) % 40] * rng.uniform(0.5, 1.5, (1900, 200))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[::97], rows[1::101] = 0, rows[1]
    queries = dict(enumerate(rows[:400] * 3))
    items = dict(enumerate(rows[400:]))
    excluded = {
        (query, item) for query in queries for item in range(query % 120, 1500, 120)
    }
    actual, num_scored = search_in_blocks(monkeypatch, queries, items, 2, excluded)
    assert actual == sort_rows(
        row[:2] for row in brute_force.top_matches(queries, items, 2, False, excluded)
    )
    assert num_scored < len(queries) * len(items) / 3


@pytest.mark.parametrize("filled", [0.002, 0.05, 1.0])
def test_norm_sketches_never_prune_pairs_that_meet_threshold(filled):
    rng = np.random.default_rng(14)
    rows = rng.exponential(size=(201, 1000)) * (rng.random((201, 1000)) < filled)
    rows[0], rows[1], rows[2] = 1, 0, np.arange(1000) == 5
    block = kernels.VectorBlock(
        make_vector_block("item_id", dict(enumerate(rows)))["vector"]
    )
    squares = block.squares(
        slice(0, len(rows)), outlines.group_columns(rows.sum(axis=0))
    )
    sketches = outlines.build_norm_sketches(squares), outlines.build_norm_sketches(
        squares, same_scale=True
    )
    scores = block.dense(unit=True) @ block.dense(unit=True).T
    for thresholds in np.sort(scores).T[[0, 100, -10, -2, -1]]:
        assert outlines.candidate_mask(*sketches, thresholds - 1e-9)[
            scores >= thresholds[:, None]
        ].all()


def test_second_pass_returns_only_items_that_can_outrank_first_pass(spark, monkeypatch):
    monkeypatch.setattr(exact, "FIRST_PASS_ITEMS", 2)
    pass_results, score_tiles = [], exact.score_tiles
    monkeypatch.setattr(
        exact,
        "score_tiles",
        lambda *args: pass_results.append(score_tiles(*args)) or pass_results[-1],
    )
    items = {7: [1.0, 9.0], 8: [1.0, -9.0], 1: [1.0, 2.0], 2: [0.5, 2.0], 3: [0.2, 2.0]}
    queries = {1: [1.0, 0.0]}
    assert_rows_equal(
        search(spark, queries, items, 2), [(1, 1, 1.0, 1), (1, 7, 1.0, 2)]
    )
    assert collect_sorted(pass_results[1], "item_id") == [(1,)]


def test_cell_scan_stops_early_when_remaining_norms_are_too_small(monkeypatch):
    monkeypatch.setattr(kernels, "_STEP_ROWS", 20)
    queries = random_unit_vectors(30, 2, seed=15)
    norms = np.random.default_rng(16).uniform(0.96, 1.04, 2000)
    items = {
        key: vector * norms[key]
        for key, vector in random_unit_vectors(2000, 2, seed=17).items()
    }
    actual, num_scored = search_in_blocks(monkeypatch, queries, items, 3)
    assert actual == sort_rows(
        row[:2] for row in brute_force.top_matches(queries, items, 3)
    )
    assert num_scored < len(queries) * len(items) / 4


def test_cell_assignment_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    monkeypatch.setattr(approximate, "_VISITS_PER_STEP", 20_000)
    centroids_df = vectors(
        spark, "cell", random_unit_vectors(200, 6, seed=12)
    ).selectExpr("int(cell) AS cell", "vector")
    materialized_df = materialize(centroids_df, "centres")
    queries_df = vectors(spark, "query_id", {})
    monkeypatch.setattr(type(queries_df), "mapInArrow", lambda _, func, schema: func)
    assign_cells = approximate._assign_nearest_cells(queries_df, materialized_df, 200)

    def measure_peak(count: int) -> int:
        batches = make_vector_block(
            "query_id", random_unit_vectors(count, 6, seed=11)
        ).to_batches()
        num_assigned, peak = measure_peak_memory(
            lambda: sum(map(len, assign_cells(iter(batches))))
        )
        assert num_assigned == count
        return peak

    assert 2 * measure_peak(200) > measure_peak(3000)


@pytest.mark.parametrize("count", [12, 25])
def test_large_probe_counts_rank_centroids_without_per_pair_scoring(
    spark, monkeypatch, count
):
    monkeypatch.setattr(approximate, "_CENTRES_PER_BLOCK", 7)
    monkeypatch.setattr(approximate, "QueryBlock", None)
    queries, centroids = random_unit_vectors(30, 6, seed=11) | {
        30: np.zeros(6)
    }, random_unit_vectors(20, 6, seed=12)
    centroids = {20: centroids[3]} | centroids
    centroids_df = materialize(
        vectors(spark, "cell", centroids).selectExpr("int(cell) AS cell", "vector"),
        "centres",
    )
    assigned_df = approximate._assign_nearest_cells(
        vectors(spark, "query_id", queries), centroids_df, count
    )
    expected = [
        (key, rank - 1, cell)
        for key, cell, _, rank in brute_force.top_matches(queries, centroids, count)
    ]
    assert_rows_equal(assigned_df.selectExpr("query_id", "posexplode(cells)"), expected)
