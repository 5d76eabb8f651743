"""Atomic commits for jobs that write multiple tables.

A job writes each table to a new directory under its target, then commits a small versioned manifest that lists
each table's directories. Readers use the latest manifest, so they never see partial writes, and an interrupted
run leaves the tables unchanged. Files under a target are never overwritten or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from string import Formatter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.sources.locations import Location
from broadsheet.sources.scratch import (
    PARQUET_CODEC,
    scratch_scope,
    short_lived_shuffles,
)
from broadsheet.sources.sizing import prefilter_by_keys

# Tiered compaction merges this many directories at one level into a single directory at the next. After n changes,
# a table has O(log n) directories and each row has been rewritten O(log n) times.
MERGE_WIDTH = 8

_MOST_VERSIONS = 2**31


@dataclass
class _TableMetadata:
    schema: dict
    key: list[str]
    partition_by: list[str]
    file_format: str
    folders: list[str] = field(default_factory=list)
    changes: int = 0
    # Maps each directory to its partition values that have been superseded by later writes.
    replaced: dict[str, list[str]] = field(default_factory=dict)
    options: dict[str, str] = field(default_factory=dict)


class Snapshot:
    """The latest published version of the tables under `target`, plus any changes staged through this object."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self._location = Location(spark, target)
        self.version = bisect_left(
            range(1, _MOST_VERSIONS),
            True,
            key=lambda version: not self._location.holds(_manifest_name(version)),
        )
        manifest = (
            json.loads(self._location.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self._views: dict[str, str] = manifest.get("views", {})
        # Small metadata values committed atomically with the tables, such as a stream's last applied batch.
        self.marks: dict = manifest.get("marks", {})
        self._published = self._manifest()

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._views

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories. Any other directory under `<target>/<name>` is safe to expire."""
        return [
            f"{self._location.path}/{folder}" for folder in self._tables[name].folders
        ]

    def stamp(self, name: str) -> str:
        """Return a version token that changes whenever the table is modified."""
        return self._tables[name].folders[-1]

    def define(self, name: str, sql: str) -> None:
        """Create or replace a view that is evaluated on every read. `sql` references other tables as `{table}`."""
        self._tables.pop(name, None)
        self._views[name] = sql

    def read(self, name: str, needed: DataFrame | None = None) -> DataFrame:
        """Read a table or view. If `needed` is given, rows that match none of its keys may be filtered out."""
        if name not in self:
            raise LookupError(
                f"no table {name} has been published under {self._location.path}"
            )
        if name in self._views:
            tables = {
                table: self.read(table)
                for _, table, _, _ in Formatter().parse(self._views[name])
                if table
            }
            return self.spark.sql(self._views[name], **tables)
        return self._merge(self._tables[name], self._tables[name].folders, needed)

    def replace(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows. `key` is the merge key for later upserts.

        `options` are passed to the DataFrameWriter for this and subsequent writes.
        """
        table = _TableMetadata(
            df.schema.jsonValue(),
            list(key),
            list(partition_by),
            file_format,
            options=dict(options or {}),
        )
        table.folders.append(self._write(name, table, df))
        self._views.pop(name, None)
        self._tables[name] = table
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the written rows."""
        return self.upsert(name, df, key=())

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence
    ) -> None:
        """Overwrite the partitions where `column` is in `values` with `df`. Readers skip the superseded partitions."""
        if name not in self:
            self.replace(name, df, partition_by=[column])
            return
        table = self._tables[name]
        for folder in table.folders:
            table.replaced[folder] = sorted(
                {*table.replaced.get(folder, []), *map(str, values)}
            )
        self.append(name, df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert `df`, replacing all existing rows with a matching key, and return the written rows.

        Only `df` is written (merge-on-read). Extra columns are kept in the result but not added to the table.
        """
        if name not in self:
            return self.replace(name, df, key)
        table = self._tables[name]
        if table.key != list(key):
            raise ValueError(f"table {name} has key {table.key}, not {list(key)}")
        if missing_columns := set(StructType.fromJson(table.schema).names) - set(
            df.columns
        ):
            raise ValueError(f"rows for table {name} lack {sorted(missing_columns)}")
        folder = self._write(name, table, df)
        table.folders.append(folder)
        table.changes += 1
        self._merge_small_folders(name, table)
        return self._scan(table, folder, df.schema)

    def publish(self) -> None:
        """Commit all staged changes atomically. Fails if another run has published since this snapshot was opened."""
        manifest = self._manifest()
        if manifest != self._published:
            self._location.create_text(_manifest_name(self.version + 1), manifest)
            self.version += 1
            self._published = manifest

    def _manifest(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"tables": tables, "views": self._views, "marks": self.marks})

    def _write(self, name: str, table: _TableMetadata, df: DataFrame) -> str:
        folder = f"{name}/{self.version + 1:010d}-{uuid4().hex}"
        writer = df.write.format(table.file_format).partitionBy(*table.partition_by)
        if table.file_format == "json":
            writer = writer.option("ignoreNullFields", False)
        if table.file_format == "parquet":
            writer = writer.option("compression", PARQUET_CODEC)
        writer.options(**table.options).save(f"{self._location.path}/{folder}")
        return folder

    def _scan(
        self, table: _TableMetadata, folder: str, schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.format(table.file_format).schema(schema)
        df = reader.load(f"{self._location.path}/{folder}").select(*schema.names)
        if replaced_partitions := table.replaced.get(folder):
            return df.filter(
                ~F.col(table.partition_by[0]).cast("string").isin(replaced_partitions)
            )
        return df

    def _merge(
        self, table: _TableMetadata, folders: list[str], needed: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        scans = [
            self._scan(table, folder, schema).withColumn("_age", F.lit(seq_num))
            for seq_num, folder in enumerate(folders)
        ]
        df = reduce(DataFrame.union, scans)
        if needed is not None:
            df = prefilter_by_keys(df, needed)
        if table.key and len(folders) > 1:
            latest_per_key = (
                df.filter(F.col("_age") > 0)
                .groupBy(*table.key)
                .agg(F.max("_age").alias("_newest"))
            )
            df = df.join(latest_per_key, table.key, "left").filter(
                F.col("_age") == F.coalesce("_newest", F.lit(0))
            )
        return df.select(*schema.names)

    def _merge_small_folders(self, name: str, table: _TableMetadata) -> None:
        compaction_interval = MERGE_WIDTH
        while table.changes % compaction_interval == 0:
            merged = self._merge(table, table.folders[-MERGE_WIDTH:])
            table.folders[-MERGE_WIDTH:] = [self._write(name, table, merged)]
            compaction_interval *= MERGE_WIDTH


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:010d}.json"


@contextmanager
def next_snapshot(spark: SparkSession, target: str) -> Iterator[Snapshot]:
    """Open a transaction on the tables under `target`. Changes are published atomically, only if the block succeeds.

    Scratch tables created in the block are deleted on exit, so read results from the snapshot afterwards.
    """
    snapshot = Snapshot(spark, target)
    with scratch_scope(), short_lived_shuffles(spark):
        yield snapshot
        snapshot.publish()
