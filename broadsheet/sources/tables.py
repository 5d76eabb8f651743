"""Parquet readers for the site's tables and logs, always using the declared schemas."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from broadsheet.schemas import SCHEMAS, check_schema


def _table_property(name: str) -> property:
    return property(lambda site: site.read(name), doc=f"The `{name}` table.")


class SiteTables:
    """Reader for a directory that stores each table as `<name>.parquet`, either a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    corpus_folders = _table_property("corpus_folders")
    corpus_files = _table_property("corpus_files")
    users = _table_property("users")
    news = _table_property("news")
    user_clicks = _table_property("user_clicks")
    feedback = _table_property("feedback")
    feed_requests = _table_property("feed_requests")
    detail_requests = _table_property("detail_requests")
    login_attempts = _table_property("login_attempts")
    embeddings = _table_property("embeddings")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def check(self, *names: str) -> None:
        """Fail fast if files do not match their declared schema. A missing column would otherwise be read as null."""
        for name in names:
            check_schema(name, self.spark.read.parquet(self.path(name)).schema)


def read_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in `input_dir` as a stream, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def literal_table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of settings or metrics. Uses Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def constant_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of numbers and strings from one literal in the query plan, using only SQL functions."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )
