"""Convert article text to TF-IDF vectors over hashed tokens. All transformations run in the JVM."""

from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct, HashingTF, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import han_bigrams
from broadsheet.functions.vectors import (
    dense_vector,
    entries,
    from_mllib,
    vector_values,
)
from broadsheet.operators.skew import skew_join, repartition_small_input
from broadsheet.sources.scratch import materialize

# The number of hash buckets, which is the dimension of every text vector.
NUM_FEATURES = 1_000

WHITESPACE = "whitespace"
HAN_BIGRAMS = "han_bigrams"

# Sentinel bucket added to every article, so that the same aggregation also yields the total article count.
_TOTAL_COUNT_BUCKET = -1


def tokenize(texts: DataFrame, mode: str = WHITESPACE) -> DataFrame:
    """Tokenize `content` into a `words` column, treating null as empty text.

    `whitespace` lowercases and splits on each ASCII whitespace character, so a Chinese paragraph without spaces
    becomes a single token. Use `han_bigrams` for such text.
    """
    if mode == HAN_BIGRAMS:
        return texts.withColumn("words", han_bigrams("content"))
    if mode == WHITESPACE:
        filled = texts.withColumn("_text", F.coalesce("content", F.lit("")))
        return (
            Tokenizer(inputCol="_text", outputCol="words")
            .transform(filled)
            .drop("_text")
        )
    raise ValueError(f"mode must be {WHITESPACE!r} or {HAN_BIGRAMS!r}, got {mode!r}")


def hashed_tf(tokens: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add `raw_features`, the term frequencies of `words` per hash bucket. Counts of colliding tokens are summed."""
    hashed = HashingTF(
        inputCol="words", outputCol="raw_features", numFeatures=num_features
    ).transform(tokens)
    return hashed.withMetadata("raw_features", {})


def postings(df: DataFrame, vector_col: str, value_col: str) -> DataFrame:
    """Explode an MLlib vector into one row per stored entry, with the other columns, `bucket` and `value_col`."""
    other_cols = [name for name in df.columns if name != vector_col]
    return df.select(
        *other_cols,
        F.inline(entries(from_mllib(vector_col))).alias("bucket", value_col),
    )


def document_frequencies(tf: DataFrame) -> DataFrame:
    """Count articles per `bucket` and in total. Uses a single aggregation, so it also supports streaming input."""
    buckets = F.array_append(from_mllib("raw_features")["indices"], _TOTAL_COUNT_BUCKET)
    return (
        tf.select(F.explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("doc_freq"))
    )


def idf_from_counts(counts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Return `bucket`, `articles`, `doc_freq` and `idf` = ln((articles + 1) / (doc_freq + 1)), even for empty buckets."""
    buckets = counts.sparkSession.range(num_features, numPartitions=1).select(
        F.col("id").cast("int").alias("bucket")
    )
    # The join below also drops null buckets. Using the same filter on both branches lets Spark compute `counts` once.
    article_count = counts.filter(F.isnotnull("bucket")).agg(
        F.coalesce(
            F.sum(F.when(F.col("bucket") == _TOTAL_COUNT_BUCKET, F.col("doc_freq"))),
            F.lit(0),
        )
    )
    return (
        buckets.join(counts, "bucket", "left")
        .select(
            "bucket",
            article_count.scalar().alias("articles"),
            F.coalesce("doc_freq", F.lit(0)).alias("doc_freq"),
        )
        .withColumn("idf", F.ln((F.col("articles") + 1) / (F.col("doc_freq") + 1)))
    )


def idf_weights(tf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Fit the IDF weight of every bucket on the articles in `tf`."""
    return idf_from_counts(document_frequencies(tf), num_features)


def apply_idf(tf: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace `raw_features` with `features`: each term frequency times its bucket's `idf`, without normalization."""
    # Collects only one weight per bucket to the driver, regardless of the number of articles.
    idf_vector = Vectors.dense(
        [idf for _, idf in sorted(weights.select("bucket", "idf").collect())]
    )
    scaler = ElementwiseProduct(
        scalingVec=idf_vector, inputCol="raw_features", outputCol="features"
    )
    return scaler.transform(tf).drop("raw_features")


@dataclass(frozen=True)
class TfIdf:
    """A catalogue's TF-IDF vectors (`news_id`, `category`, `features`) and the IDF weights fitted on it."""

    features: DataFrame
    weights: DataFrame
    mode: str = WHITESPACE
    num_features: int = NUM_FEATURES

    def transform(self, texts: DataFrame) -> DataFrame:
        """Replace the `content` of new texts with TF-IDF `features`, without refitting the weights."""
        return apply_idf(term_counts(texts, self.mode, self.num_features), self.weights)


def term_counts(
    texts: DataFrame, mode: str = WHITESPACE, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Replace `content` with hashed term frequencies in `raw_features`. The first column must be the document ID."""
    repartitioned = repartition_small_input(texts, texts.columns[0])
    return hashed_tf(tokenize(repartitioned, mode), num_features).drop(
        "content", "words"
    )


def tfidf(
    news: DataFrame, mode: str = WHITESPACE, num_features: int = NUM_FEATURES
) -> TfIdf:
    """Fit IDF weights on all of `news` and vectorize every article. The text is read and tokenized only once."""
    tf = materialize(
        term_counts(news.select("news_id", "category", "content"), mode, num_features),
        "term-counts",
    )
    weights = idf_weights(tf, num_features)
    return TfIdf(apply_idf(tf, weights), weights, mode, num_features)


def assemble_features(
    df: DataFrame, input_cols: list[str], output_col: str = "vector"
) -> DataFrame:
    """Concatenate the numeric and vector `input_cols` into a dense MLlib vector in `output_col`."""
    if df.isEmpty():
        return df.withColumn(output_col, dense_vector(F.array().cast("array<double>")))
    assembled = VectorAssembler(inputCols=input_cols, outputCol=output_col).transform(
        df
    )
    return assembled.withColumn(
        output_col, dense_vector(vector_to_array(F.col(output_col)))
    )


def history_features(history: DataFrame, features: DataFrame) -> DataFrame:
    """Add each article's `category` and stored vector values, as the array `feature_values` and as `feature_vector`."""
    values = features.select(
        "news_id", "category", vector_values("features").alias("feature_values")
    )
    dense = values.withColumn("dense", dense_vector("feature_values"))
    vectors = assemble_features(dense, ["dense"], "feature_vector")
    return skew_join(history, vectors, "news_id").select(
        *history.columns, "category", "feature_values", "feature_vector"
    )


def hash_collisions(
    news: DataFrame, mode: str = WHITESPACE, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return the distinct token count, total occurrences and most frequent token for each non-empty bucket."""
    tokenized = tokenize(
        repartition_small_input(news.select("news_id", "content"), "news_id"), mode
    )
    token_counts = (
        tokenized.select(F.explode("words").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("uses"))
    )
    hashed = hashed_tf(token_counts.withColumn("words", F.array("token")), num_features)
    return hashed.groupBy(from_mllib("raw_features")["indices"][0].alias("bucket")).agg(
        F.count("*").alias("distinct_tokens"),
        F.sum("uses").alias("occurrences"),
        F.min_by("token", F.struct(-F.col("uses"), "token")).alias("top_token"),
        F.max("uses").alias("top_occurrences"),
    )
