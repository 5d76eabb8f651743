"""Shared helpers for preparing the input of corpus operators and joining their results.

All operators handle null and duplicate ids the same way: rows with a null id are dropped, and rows that share an id
are deduplicated (see `deduplicate_by_id`). Extra columns never affect an operator, regardless of their names. When an
operator returns the input columns, any that has the same name as a result column is replaced.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.skew import skew_join, repartition_small_input
from broadsheet.sources.scratch import materialize
from broadsheet.sources.sizing import fits_broadcast

# Maximum size of a table, serialized as JSON, that `join_by_size` will broadcast.
BROADCAST_BYTES = 32 * 2**20


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping the row with the smallest `content` (nulls last).

    Only the ids are shuffled unless duplicates are found.
    """
    valid_df = df.filter(F.isnotnull(id_column))
    if valid_df.groupBy(id_column).count().filter("count > 1").count() == 0:
        return valid_df
    packed = valid_df.select(F.struct("*").alias("row"))
    window = Window.partitionBy(f"row.{id_column}").orderBy(
        F.asc_nulls_last(f"row.{content}"), F.md5(F.to_json("row"))
    )
    return (
        packed.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .select("row.*")
    )


def select_document_texts(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, deduplicate by id, and repartition small inputs to use all cores."""
    selected = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )
    return repartition_small_input(deduplicate_by_id(selected), "doc_id")


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against `rejected` on `doc_id`, keeping all document columns.

    If the rejected ids are small enough to broadcast, no text is shuffled. Otherwise it is shuffled once, without a sort.
    """
    ids = materialize(rejected.select("doc_id"), "rejected-documents")
    return deduplicate_by_id(documents).join(
        ids if fits_broadcast(ids) else ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Join `results` to the documents on `doc_id`. `results` has one row per document, so it is never broadcast."""
    result_columns = [name for name in results.columns if name != "doc_id"]
    return (
        deduplicate_by_id(documents)
        .drop(*result_columns)
        .join(results.hint("shuffle_hash"), "doc_id")
    )


def join_by_size(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join `table` if it is small enough, otherwise salt hot keys. `table` should be cheap to scan."""
    size_bytes = (
        table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return (
        df.join(F.broadcast(table), on, how)
        if size_bytes <= BROADCAST_BYTES
        else skew_join(df, table, on, how)
    )


def draw(seed: int, *key: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and key, so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, key: Sequence[str], size: int, total: int, seed: int
) -> DataFrame:
    """Sample at most `size` of the `total` rows for model fitting, uniformly by `key` and regardless of partitioning."""
    random_value = draw(seed, *key)
    return df.filter(random_value * total < size).orderBy(random_value).limit(size)
