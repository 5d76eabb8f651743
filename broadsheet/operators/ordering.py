"""Ranks and row numbers, without sending a whole table or a whole group through one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.sources.scratch import materialize
from broadsheet.sources.tables import constant_table


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark also applies the `row_number` limit before the shuffle, so a hot group sends only `k` rows per map task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start` as `output_col`, ordered by the unique key `order_by`.

    Rows are range-partitioned and numbered within each partition, then shifted by a per-partition offset. If
    `order_by` is empty, rows are numbered in their existing partitions and nothing is shuffled.
    """
    sorted_df = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    # Range boundaries are sampled, so materialize the partitions once instead of recomputing them for each reader.
    partitioned = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        "numbered",
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.min("_place")).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=start)
    offsets = [
        (partition_id, first - min_id)
        for first, (partition_id, _, min_id) in zip(starts, partition_stats)
    ]
    numbered = partitioned.join(
        F.broadcast(
            constant_table(df.sparkSession, "_slice int, _shift long", offsets)
        ),
        "_slice",
    )
    return numbered.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
