"""Small synthetic corpora for the tests."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal, table

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "score count words term position start end row copy point shard slot hash cuts node tokens topic path"


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of five to nine synthetic words."""
    sentences = []
    while num_words > 0:
        length = min(rng.randint(5, 9), num_words)
        sentences.append(
            " ".join(
                f"w{rng.randrange(vocab_size)}" for _ in range(length)
            ).capitalize()
            + "."
        )
        num_words -= length
    return " ".join(sentences)


def tokenize(text: str | None) -> list[str]:
    lowercased = "".join(
        char.lower() if char.isascii() else char for char in text or ""
    )
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


def make_edge_case_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build documents from `texts`, adding edge cases that must not affect results: duplicate rows, a null ID,
    a null text under an existing ID, and conflicting column names.
    """
    rows = list(texts.items())
    if rows:
        rows += [*rows[:2], (None, rows[0][1]), (rows[0][0], None)]
    conflicting_exprs = [f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS.split()]
    metadata_exprs = [
        "nullif(concat('s', doc_id % 3), 's0') AS source",
        "nullif(concat('l', doc_id % 2), 'l0') AS lang",
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *metadata_exprs, *conflicting_exprs
    )


def assert_leading_columns_match_sql(
    result: DataFrame, data_dir: str, sql: str
) -> None:
    """Assert that the leading columns of `result` match the output of running `sql` in DuckDB."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns[: expected.num_columns] == expected.column_names
    assert_rows_equal(
        result.select(*expected.column_names),
        [row.values() for row in expected.to_pylist()],
    )
