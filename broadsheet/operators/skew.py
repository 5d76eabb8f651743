"""Mitigate data skew when one article, user or name accounts for a large fraction of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here the lookup side is
often an aggregate, so hot keys are salted explicitly.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.sources.sizing import estimated_bytes, fits_broadcast
from broadsheet.sources.tables import constant_table

SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this have unreliable estimates and are too small to cause straggler tasks.
FEWEST_SAMPLED_ROWS = 100

# Spark assigns up to this much input to one task, so less input per core may leave cores idle.
_BYTES_PER_TASK = 128 * 2**20


class HotKeys:
    """The keys of `df` that would fill over half a shuffle partition, detected lazily on first use."""

    def __init__(self, df: DataFrame, on: str | Sequence[str]):
        self._on = [on] if isinstance(on, str) else list(on)
        self._rows = df

    @cached_property
    def parts(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, indexed by key hash.

        With P shuffle partitions at most 2P keys can be hot, which bounds the data collected and broadcast.
        Sampling affects only how rows are partitioned, never the result.
        """
        max_hot_keys = 2 * int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sampled = self._rows.select(*self._on).sample(SAMPLE_FRACTION, seed=0)
        counts = (
            sampled.select(F.xxhash64(*self._on).alias("key")).rollup("key").count()
        )
        frequent = counts.filter(F.col("count") >= FEWEST_SAMPLED_ROWS)
        top_counts = dict(
            frequent.orderBy(F.desc("count"), "key").limit(max_hot_keys + 1).collect()
        )
        total = top_counts.pop(None, 0)
        return {
            key: math.ceil(n * max_hot_keys / total)
            for key, n in top_counts.items()
            if n * max_hot_keys > total
        }

    def includes_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self._on).isin(list(self.parts))

    def hot_rows(self) -> DataFrame:
        """Return the rows of the source DataFrame that have a hot key."""
        return self._rows.filter(self.includes_row())

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key, salting hot keys to distribute their rows across all partitions."""
        salt = [F.when(self.includes_row(), F.hash(*df.columns))] if self.parts else []
        return df.repartition(*self._on, *salt)

    def join(self, df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to `table`, broadcasting `table` if it is small enough and salting hot keys otherwise."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of hot keys"
            )
        if fits_broadcast(table):
            return df.join(F.broadcast(table), self._on, how)
        if not self.parts:
            return df.join(table, self._on, how)
        hot_keys_df = constant_table(
            df.sparkSession, "_key long, _parts int", self.parts.items()
        )
        key_hash = F.xxhash64(
            *(F.col(name).cast(df.schema[name].dataType) for name in self._on)
        )
        num_salts = F.coalesce("_parts", F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_salt_count = side_df.withColumn("_key", key_hash).join(
                F.broadcast(hot_keys_df), "_key", "left"
            )
            return with_salt_count.select(*side_df.columns, salt.alias("_salt"))

        # The salt is a deterministic function of the row, so a retried task sends each row to the same partition.
        salted_df = add_salt(df, F.pmod(F.hash(*df.columns), num_salts))
        replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return salted_df.join(replicated_df, [*self._on, "_salt"], how).drop("_salt")


def find_hot_keys(
    df: DataFrame, on: str | Sequence[str], like: DataFrame | HotKeys | None = None
) -> HotKeys:
    """Return the hot keys of `df`. Detecting them requires an extra scan.

    If that is expensive, set `like` to a cheaper DataFrame with the same keys, or to an existing `HotKeys` to reuse.
    """
    return (
        like if isinstance(like, HotKeys) else HotKeys(df if like is None else like, on)
    )


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `table` with few rows per join key. See `find_hot_keys` for `like`."""
    return find_hot_keys(df, on, like).join(df, table, how)


def repartition_small_input(df: DataFrame, *key: str) -> DataFrame:
    """Repartition input from a few small files before expensive per-row work. Larger inputs are left unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimated_bytes(df) > cores * _BYTES_PER_TASK
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores, *key)
