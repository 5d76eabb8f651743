"""Consistent hashing with virtual nodes and bounded loads, using only DataFrame functions.

Each shard owns many virtual nodes on a hash ring. A document is assigned to the first node clockwise from its key's
hash; if that node's shard is full, it moves on to the next node whose shard has room. No shard exceeds its capacity,
and changing the shard count reassigns few documents beyond those moving to a new shard or off a removed one.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.tables import deduplicate_by_id, join_results
from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize
from broadsheet.sources.tables import constant_table

VIRTUAL_NODES = 512

_RING_BITS = 63


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Return `doc_id, shard, slot, home_shard` per document. Shard and slot numbers are zero-based and contiguous.

    A shard holds at most `1 + slack` times the average number of documents; with zero slack, shard sizes differ by at
    most one. `home_shard` is the shard that the ring would assign without capacity limits.

    Documents with the same `key` (including null) share a ring position and take priority over those with a unique
    key. They are split across shards only if such groups alone fill a shard. Remaining ties go to the smaller
    `doc_id`. Empty input returns no rows. See `broadsheet.llm.tables` for the handling of null and duplicate ids.

    Each pass processes all pending documents at once, so every pass but the last fills at least one shard, and usually
    half of the open ones. Passes operate only on ids and hashes, and after the first, only on the overflow.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    deduplicated = deduplicate_by_id(documents, content=key)
    points = materialize(
        deduplicated.select("doc_id", ring_position(F.col(key)).alias("point")),
        "ring-points",
    )
    shared_points = (
        points.groupBy("point")
        .count()
        .filter("count > 1")
        .select("point", F.lit(False).alias("alone"))
    )
    flagged = skew_join(
        points, materialize(shared_points, "shared-points"), "point", "left"
    ).fillna(True, ["alone"])
    pending = _assign_ring_shard(
        flagged, list(range(num_shards)), virtual_nodes
    ).withColumn("home_shard", F.col("shard"))

    total = points.count()
    capacities = shard_capacities(total, num_shards, slack)
    loads = [0] * num_shards
    assignments = []
    while True:
        with_slots, loads = _assign_slots(pending, loads, capacities)
        assignments.append(
            with_slots.filter("slot < capacity").select(
                "doc_id", "shard", "slot", "home_shard"
            )
        )
        if sum(loads) == total:
            return reduce(DataFrame.union, assignments)
        overflow = with_slots.filter("slot >= capacity").select(
            "doc_id", "point", "alone", "home_shard"
        )
        open_shards = [
            shard for shard in range(num_shards) if loads[shard] < capacities[shard]
        ]
        pending = _assign_ring_shard(overflow, open_shards, virtual_nodes)


def with_shards(
    documents: DataFrame, num_shards: int, key: str = "doc_id", slack: float = 0.0
) -> DataFrame:
    """Add the `assign_shards` columns to the documents, replacing any existing columns with the same names."""
    return join_results(documents, assign_shards(documents, num_shards, key, slack))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `with_shards` as Parquet to a new directory, partitioned as `shard=<number>`.

    Each file holds a sorted, contiguous range of slots, so multiple tasks can write one shard in parallel.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_capacities(total: int, num_shards: int, slack: float) -> list[int]:
    """Return the capacity of each shard when distributing `total` documents."""
    if slack:
        return [math.ceil((1 + slack) * total / num_shards)] * num_shards
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def ring_position(*key: Column) -> Column:
    """Hash a key to its position on the ring."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - _RING_BITS)


def ring_nodes(
    spark: SparkSession, shard_ids: list[int], virtual_nodes: int
) -> DataFrame:
    """Return `point, shard` for every virtual node. A shard's points do not depend on which other shards exist."""
    replicas = constant_table(
        spark, "shard int", ((shard,) for shard in shard_ids)
    ).withColumn("replica", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
    return replicas.select(
        ring_position(F.col("shard"), F.col("replica")).alias("point"), "shard"
    )


def _assign_ring_shard(
    df: DataFrame, shard_ids: list[int], virtual_nodes: int
) -> DataFrame:
    """Add the `shard` of the first virtual node at or after each row's `point`.

    Uses a binned range join: the ring is divided into roughly one equal-width bin per node, and each arc is listed
    under every bin it overlaps. The lookup table has at most three rows per virtual node, regardless of data size.
    """
    num_nodes = len(shard_ids) * virtual_nodes
    bin_shift = _RING_BITS - num_nodes.bit_length()
    nodes = F.col("nodes")

    def build_arc(index: Column) -> Column:
        return F.struct(
            F.coalesce(F.get(nodes, index - 1).point, F.lit(-1)).alias("after"),
            F.coalesce(F.get(nodes, index).point, F.lit(2**_RING_BITS - 1)).alias(
                "up_to"
            ),
            nodes[index % num_nodes].shard.alias("shard"),
        )

    ring = ring_nodes(df.sparkSession, shard_ids, virtual_nodes).agg(
        F.sort_array(F.collect_list(F.struct("point", "shard"))).alias("nodes")
    )
    arcs = ring.select(
        F.inline(F.transform(F.sequence(F.lit(0), F.lit(num_nodes)), build_arc))
    )
    binned_arcs = arcs.withColumn(
        "cell",
        F.explode(
            F.sequence(
                F.shiftright("after", bin_shift), F.shiftright("up_to", bin_shift)
            )
        ),
    )
    joined = df.withColumn("cell", F.shiftright("point", bin_shift)).join(
        F.broadcast(binned_arcs), "cell"
    )
    return joined.filter("point > after AND point <= up_to").select(
        *df.columns, "shard"
    )


def _assign_slots(
    pending: DataFrame, loads: list[int], capacities: list[int]
) -> tuple[DataFrame, list[int]]:
    """Number the documents in each shard. Return them with `slot` and the shard's `capacity`, and the updated loads.

    The range partitioning includes `doc_id`, so neither a shard nor a hot key is forced through a single task. Only
    summaries per shard and partition are collected to the driver: at most one row per partition plus one per shard.
    """
    sort_keys = ["shard", "alone", F.xxhash64("point"), "doc_id"]
    sorted_df = pending.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = materialize(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        ),
        "shard-queues",
    )
    next_slots = list(loads)
    offsets = []
    for shard, partition_id, row_count, min_row_id in sorted(
        indexed.groupBy("shard", "part").agg(F.count("*"), F.min("place")).collect()
    ):
        offsets.append(
            (shard, partition_id, next_slots[shard] - min_row_id, capacities[shard])
        )
        next_slots[shard] += row_count
    offsets_df = constant_table(
        pending.sparkSession, "shard int, part int, shift long, capacity long", offsets
    )
    with_slots = indexed.join(F.broadcast(offsets_df), ["shard", "part"]).withColumn(
        "slot", F.col("place") + F.col("shift")
    )
    return with_slots, list(map(min, next_slots, capacities))
