"""Score queries against the items in the cells they probe, in tiles of bounded size.

Small cells are packed into *shards*, so a query is shuffled once per shard rather than once per cell. Both sides of a
shard are hash-partitioned into blocks, and a tile pairs one query block with one item block. Regardless of cell size,
no task holds more than two blocks, and a task emits only each query's local top `k`.

Tiling replicates each block once per block on the other side. When queries probe much of a large catalogue, that cost
grows with the product of both sides, so the items are *scanned* instead: they are materialized once, and each query
block reads them in batches and keeps its top `k`. Shuffle and write volume then grow only linearly with the input.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.ordering import top_per_group
from broadsheet.operators.search.kernels import QueryBlock, Tile
from broadsheet.operators.search.stored import read_blocks, readable_in_tasks
from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize
from broadsheet.sources.sizing import prefilter_by_keys

# Scores are compared at this precision so that floating-point noise does not affect rankings.
SCORE_DECIMALS = 6

# Maximum vectors per block. Blocks are smaller if their dense matrix would exceed `BLOCK_CELLS` elements.
BLOCK_ROWS = 32_768
BLOCK_CELLS = 2**25

FEWEST_QUERIES_PER_BLOCK = 256
MOST_TASKS = 200_000

_TILES_PER_CORE = 4
# A scan reads every item once per query block, which pays off when at least this fraction of all pairs is scored.
_SWEPT_SHARE = 1 / 512
# Small blocks add no shuffle cost to a scan, so its dense matrices are capped at this many elements.
_SWEPT_CELLS = 2**23
FEW_ENTRIES = 1


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for selecting matches: the top `k`, optionally positive scores only, omitting `excluded` pairs."""

    k: int
    positive_only: bool = False
    excluded: DataFrame | None = None


def merge_top_k(
    scored_df: DataFrame, k: int, group_cols: tuple[str, ...] = ("query_id",)
) -> DataFrame:
    """Merge per-tile results into one ranked top-`k` list per query."""
    return top_per_group(scored_df, group_cols, [F.desc("rounded"), "item_id"], k)


def block_rows(width: int) -> int:
    """Return the maximum number of vectors per block for vectors of dimension `width`."""
    return max(1, min(BLOCK_ROWS, BLOCK_CELLS // max(width, 1)))


@dataclass
class _Shard:
    block_rows: int
    cells: list[int] = field(default_factory=list)
    items: int = 0
    queries: int = 0
    pairs: int = 0


def score_tiles(
    queries: DataFrame, items: DataFrame, wanted: MatchCriteria, per_cell: bool = False
) -> DataFrame:
    """Return the top matches per query and tile: `query_id`, `item_id`, `cell`, `score`, `rounded`.

    `queries` has `query_id`, `vector` and the array of `cells` to probe; `items` has `item_id`, `vector` and `cell`.
    Both are read more than once. Callers must keep the cell ID range bounded, as the layout is embedded in the plan.
    With `per_cell`, no two cells share a tile. If `queries` has a `bar` column, matches scoring below that threshold
    may be pruned.
    """
    probes = queries.select(
        "query_id", "vector", F.posexplode("cells").alias("turn", "cell")
    )
    shards, num_queries, width = _pack_shards(probes, items, per_cell)
    num_items = sum(shard.items for shard in shards)
    share = sum(shard.pairs for shard in shards) / max(num_queries * num_items, 1)
    prefer_scan = (
        not per_cell and num_items > block_rows(width) and share >= _SWEPT_SHARE
    )
    if prefer_scan and readable_in_tasks(items.sparkSession):
        probed_items = items.filter(
            F.isnotnull(_make_shard_lookup(shards)(F.col("cell")))
        )
        return _scan_top_k(queries, probed_items, wanted, num_queries, width, share)

    layout, num_tasks = _plan_tiles(items.sparkSession, shards)
    lookup_shard = _make_shard_lookup(shards)

    def hash_to_block(side: str) -> Column:
        return F.pmod(F.xxhash64(f"{side}_id"), F.col(f"shard.{side}_blocks"))

    def explode_blocks(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"shard.{side}_blocks") - 1))

    def assign_tiles(
        df: DataFrame, shard_id: Column, query_block: Column, item_block: Column
    ) -> DataFrame:
        with_shard = df.withColumn("number", shard_id).withColumn(
            "shard", F.get(layout, "number")
        )
        with_blocks = with_shard.withColumn("query_block", query_block).withColumn(
            "item_block", item_block
        )
        tile = F.expr("shard.first_tile + query_block * shard.item_blocks + item_block")
        return with_blocks.select(
            *df.columns,
            tile.alias("tile"),
            (tile % num_tasks).cast("int").alias("task"),
        )

    cell_shard = lookup_shard(F.col("cell"))
    if per_cell:
        query_df = probes.withColumn("cells", F.array("cell"))
        query_shard = cell_shard
    else:
        query_df = queries
        query_shard = F.explode(F.array_distinct(F.transform("cells", lookup_shard)))
    left = assign_tiles(
        query_df, query_shard, hash_to_block("query"), explode_blocks("item")
    )
    right = assign_tiles(
        items.select("item_id", "vector", "cell"),
        cell_shard,
        explode_blocks("query"),
        hash_to_block("item"),
    )
    right = right.withColumn(
        "query_id", F.lit(None).cast(queries.schema["query_id"].dataType)
    )
    if wanted.excluded is not None:
        exclusions = assign_tiles(
            _route_exclusions(wanted.excluded, queries, items),
            cell_shard,
            hash_to_block("query"),
            hash_to_block("item"),
        )
        right = right.unionByName(exclusions, allowMissingColumns=True)

    def group_by_tile(df: DataFrame) -> GroupedData:
        return (
            df.toDF(*df.columns)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "tile")
        )

    kernel_args = (wanted.k, wanted.positive_only, SCORE_DECIMALS)
    tiles = group_by_tile(left).cogroup(group_by_tile(right))
    return tiles.applyInArrow(
        lambda query_table, item_table: Tile(
            query_table, item_table, *kernel_args
        ).best(),
        _scored_schema(queries, items),
    )


def _scored_schema(queries: DataFrame, items: DataFrame) -> str:
    id_fields = f"query_id {dict(queries.dtypes)['query_id']}, item_id {dict(items.dtypes)['item_id']}"
    return f"{id_fields}, cell int, score double, rounded double"


def _scan_top_k(
    queries: DataFrame,
    items: DataFrame,
    wanted: MatchCriteria,
    count: int,
    width: int,
    share: float,
) -> DataFrame:
    """Return the top matches for `count` queries probing a fraction `share` of the items, shuffling each row once."""
    # Scan items with large norms first, as they raise the score threshold that later items must beat.
    norm = (
        (F.col("length") if "length" in items.columns else F.lit(1))
        .cast("float")
        .alias("length")
    )
    # Cluster very sparse items so that a batch uses few matrix columns; only those columns are multiplied.
    sparsity_keys = [F.size("vector.values") <= FEW_ENTRIES, F.get("vector.indices", 0)]
    sort_keys = [F.desc("cell"), F.desc("length"), *sparsity_keys, "item_id"]
    with_norm = items.select("item_id", "vector", "cell", norm)
    sorted_items = with_norm.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    files = sorted(materialize(sorted_items, "swept-items").inputFiles())

    batch_rows = scan_batch_rows(width)
    group_by_block = make_query_block_grouper(items.sparkSession, count, width, share)
    id_types = {
        "query_id": queries.schema["query_id"].dataType,
        "item_id": items.schema["item_id"].dataType,
    }
    empty_pairs = items.sparkSession.range(0).select(
        *(F.lit(None).alias(name) for name in id_types)
    )
    excluded = (
        empty_pairs
        if wanted.excluded is None
        else prefilter_by_keys(wanted.excluded, queries.select("query_id"))
    )
    excluded = excluded.select(
        *(F.col(name).try_cast(dtype).alias(name) for name, dtype in id_types.items())
    )
    kernel_args = (wanted.k, wanted.positive_only, SCORE_DECIMALS)

    def score_block(query_table: pa.Table, exclusions: pa.Table) -> pa.Table:
        return QueryBlock(query_table, exclusions, *kernel_args).best(
            read_blocks(files, batch_rows)
        )

    return (
        group_by_block(queries)
        .cogroup(group_by_block(excluded))
        .applyInArrow(score_block, _scored_schema(queries, items))
    )


def scan_batch_rows(width: int) -> int:
    """Return the number of vectors a scan reads per batch for vectors of dimension `width`."""
    return min(block_rows(width), max(1, _SWEPT_CELLS // max(width, 1)))


def make_query_block_grouper(
    spark: SparkSession, count: int, width: int, share: float = 1.0
) -> Callable[[DataFrame], GroupedData]:
    """Return a function that groups rows into blocks by `query_id` hash, sized for a scan with `count` queries."""
    # The fewer items each query probes, the more queries a block needs to amortize the scan.
    queries_per_block = max(
        scan_batch_rows(width), block_rows(width) * _SWEPT_SHARE / share
    )
    cores = spark.sparkContext.defaultParallelism
    full_wave_blocks = min(
        cores * math.ceil(count / queries_per_block / cores),
        count // FEWEST_QUERIES_PER_BLOCK,
    )
    num_blocks = max(math.ceil(count / queries_per_block), full_wave_blocks, 1)
    num_tasks = min(num_blocks, MOST_TASKS)

    def group_by_block(df: DataFrame) -> GroupedData:
        block = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
        with_block = df.withColumns(
            {"block": block, "task": (block % num_tasks).cast("int")}
        )
        return (
            with_block.toDF(*with_block.columns)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "block")
        )

    return group_by_block


def _route_exclusions(
    excluded: DataFrame, queries: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the excluded pairs that would otherwise be scored, with the item's `cell`."""
    prefiltered = prefilter_by_keys(excluded, queries.select("query_id"))
    with_item_cell = skew_join(
        prefiltered, items.select("item_id", "cell"), "item_id", like=excluded
    )
    with_query_cells = skew_join(
        with_item_cell, queries.select("query_id", "cells"), "query_id", like=excluded
    )
    return with_query_cells.filter(F.array_contains("cells", F.col("cell"))).drop(
        "cells"
    )


def _pack_shards(
    probes: DataFrame, items: DataFrame, per_cell: bool
) -> tuple[list[_Shard], int, int]:
    """Pack the cells that have both queries and items into shards. A large cell gets its own shard.

    Return the shards, the total number of queries and the vector dimension.
    """
    combined = probes.select("cell", "turn").unionByName(
        items.select("cell", "vector.size"), allowMissingColumns=True
    )
    aggs = [
        F.count("turn"),
        F.count("size"),
        F.max("size"),
        F.count_if(F.col("turn") == 0).alias("first_visits"),
    ]
    cell_stats = sorted(combined.groupBy("cell").agg(*aggs).collect())
    num_queries = sum(row.first_visits for row in cell_stats)

    shards: list[_Shard] = []
    for cell, query_count, item_count, width, _ in cell_stats:
        if query_count and item_count:
            if (
                per_cell
                or not shards
                or shards[-1].items + item_count > shards[-1].block_rows
            ):
                shards.append(_Shard(block_rows(width)))
            shards[-1].cells.append(cell)
            shards[-1].items += item_count
            shards[-1].queries = min(shards[-1].queries + query_count, num_queries)
            shards[-1].pairs += query_count * item_count
    return (
        shards,
        num_queries,
        max((width or 1 for _, _, _, width, _ in cell_stats), default=1),
    )


def _make_shard_lookup(shards: list[_Shard]) -> Callable[[Column], Column]:
    """Return a function that maps a cell column to its shard ID, or to null if the cell is in no shard."""
    shard_by_cell = {
        cell: shard_id for shard_id, shard in enumerate(shards) for cell in shard.cells
    }
    cell_range = range(min(shard_by_cell, default=0), max(shard_by_cell, default=0) + 1)
    lookup_array = F.from_json(
        F.lit(json.dumps([shard_by_cell.get(cell) for cell in cell_range])),
        "array<int>",
    )
    return lambda cell: F.get(lookup_array, cell - cell_range.start)


def _plan_tiles(spark: SparkSession, shards: list[_Shard]) -> tuple[Column, int]:
    """Return the tile layout of each shard as an array column, and the number of tasks to run the tiles."""
    cores = spark.sparkContext.defaultParallelism
    total_pairs = sum(shard.queries * shard.items for shard in shards)
    full_tiles = sum(
        shard.queries * shard.items / shard.block_rows**2 for shard in shards
    )
    # With about one large tile per core, one extra tile would double the runtime. Smaller tiles balance the load.
    slots = cores * min(
        _TILES_PER_CORE, math.ceil(_TILES_PER_CORE * full_tiles / cores)
    )

    layout, num_tiles, shuffled_blocks = [], 0, 0.0
    for shard in shards:
        item_blocks = math.ceil(shard.items / shard.block_rows)
        shard_slots = slots * shard.queries * shard.items // total_pairs
        blocks_to_fill_slots = min(
            shard_slots // item_blocks, shard.queries // FEWEST_QUERIES_PER_BLOCK
        )
        query_blocks = max(
            math.ceil(shard.queries / shard.block_rows), blocks_to_fill_slots
        )
        layout.append(
            {
                "query_blocks": query_blocks,
                "item_blocks": item_blocks,
                "first_tile": num_tiles,
            }
        )
        num_tiles += query_blocks * item_blocks
        shuffled_blocks += (
            shard.queries * item_blocks + shard.items * query_blocks
        ) / shard.block_rows

    num_tasks = min(max(slots, math.ceil(shuffled_blocks)), num_tiles, MOST_TASKS)
    schema = "array<struct<query_blocks: long, item_blocks: long, first_tile: long>>"
    return F.from_json(F.lit(json.dumps(layout)), schema), max(1, num_tasks)
