"""From raw documents to balanced training shards, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data directory
described in `broadsheet.llm.queries`. Every stage preserves the input columns, drops rows with a null `doc_id`,
deduplicates by `doc_id`, processes texts without truncation, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm.decontamination import decontaminate
from broadsheet.llm.mixing import sample_mixture
from broadsheet.llm.queries import SHARDS, read_table, toxicity_model
from broadsheet.llm.sharding import with_shards, write_shards
from broadsheet.llm.simhash import drop_near_duplicates
from broadsheet.llm.toxicity import drop_toxic
from broadsheet.session import build_session
from broadsheet.sources.scratch import create_scratch_dir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `sf_dir` labels. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to rebalance token shares by source, language and topic. Null counts as a distinct source or language."""
    return sample_mixture(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard`, `slot` and `home_shard` columns. Shard row counts differ by at most one."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_dir(spark, name)}/documents"
        with scratch_scope():
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(path)
        docs = spark.read.schema(output_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--target", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.target)


if __name__ == "__main__":
    main()
