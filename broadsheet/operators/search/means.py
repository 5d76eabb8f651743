"""Mean vector aggregation by key, used for user preference profiles and cluster centroids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import VECTOR_TYPE
from broadsheet.operators.search.kernels import running_means
from broadsheet.operators.skew import HotKeys


def mean_vectors(df: DataFrame, key: str, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return the mean `vector` struct for each integer `key`, omitting zero entries.

    Vectors are shuffled whole and streamed in key order, so a task never holds all of a key's vectors in memory.
    `hot_keys` are first pre-aggregated across multiple tasks to mitigate skew.
    """

    def aggregate_partitions(partitioned_df: DataFrame) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(key).select(
            F.col(key).cast("long"), "weight", "vector"
        )
        return sorted_df.mapInArrow(
            running_means, f"{key} long, weight double, vector {VECTOR_TYPE}"
        )

    weighted_df = df.withColumn("weight", F.lit(1.0))
    if hot_keys and hot_keys.parts:
        weighted_df = aggregate_partitions(hot_keys.gather(weighted_df))
    return aggregate_partitions(weighted_df.repartition(key)).drop("weight")
