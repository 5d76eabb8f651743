"""Predefined corpus reports over a directory of tables, each a function of `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `embeddings` (vec_id, embedding) as `<name>.parquet`. Each `<QUERY>_SQL` constant is a DuckDB reference query for
the leading columns of a report, which the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.decontamination import find_contamination
from broadsheet.llm.licenses import scan_licenses
from broadsheet.llm.mixing import build_mixture, profile
from broadsheet.llm.neighbours import nearest_neighbours
from broadsheet.llm.sentence_dedup import remove_repeated_spans
from broadsheet.llm.sharding import assign_shards
from broadsheet.llm.simhash import find_near_duplicates
from broadsheet.llm.tables import select_document_texts
from broadsheet.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from broadsheet.llm.words import WORD_PATTERN

SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and which items it overlaps."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.by_document().select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, words[start:start + width - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)),
runs AS (
    SELECT doc_id, start, words[start:start + width - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM texts, (SELECT DISTINCT width FROM windows))),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one, co-locating identical texts."""
    documents = read_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + 1
    sizes = select_document_texts(documents).select(
        "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
    )
    return sizes.join(assign_shards(documents, SHARDS, key="text"), "doc_id").select(
        *sizes.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occurred earlier in the corpus from each text, and report what was removed."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50, with the measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and `sampled` flag in a mix rebalanced by source, language and topic."""
    return build_mixture(profile(read_table(spark, data_dir, "documents"))).documents


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and the positions of license-related phrases."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "phrases", F.filter("matches", lambda match: match.kind == "phrase")
    ).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_REPORT_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, start, CASE
        WHEN words[start + 1:start + 2] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[start + 1:start + 3] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN words[start + 1:start + 3] = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM (SELECT *, unnest(range(len(words))) AS start FROM texts))
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(start) AS first_word,
    max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the flagged spans of its text."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )
