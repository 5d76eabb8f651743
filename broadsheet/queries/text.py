"""Queries for each stage of the TF-IDF pipeline, from article text to feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import tfidf
from broadsheet.plans.models import publish_tfidf
from broadsheet.queries.shared_sql import (
    HAN_BIGRAM_TOKENS_CTE,
    WHITESPACE_TOKENS_CTE,
    tfidf_ctes,
)
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import create_scratch_dir
from broadsheet.sources.tables import SiteTables


def tokenize_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each article and tokenize it on whitespace."""
    return tfidf.tokenize(SiteTables(spark, data_dir).news).select("news_id", "words")


TOKENIZE_NEWS_SQL = f"WITH {WHITESPACE_TOKENS_CTE} SELECT * FROM tokenized"


def tokenize_han_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article into overlapping Han character bigrams."""
    return tfidf.tokenize(SiteTables(spark, data_dir).news, tfidf.HAN_BIGRAMS).select(
        "news_id", "words"
    )


TOKENIZE_HAN_BIGRAMS_SQL = f"WITH {HAN_BIGRAM_TOKENS_CTE} SELECT * FROM tokenized"


def _term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.term_counts(
        SiteTables(spark, data_dir).news.select("news_id", "content")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per article and hash bucket."""
    counts = tfidf.postings(_term_counts(spark, data_dir), "raw_features", "term_count")
    return counts.withColumn("term_count", F.col("term_count").cast("long"))


HASHED_TERM_COUNTS_SQL = f"WITH {tfidf_ctes()} SELECT * FROM term_counts"


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each hash bucket."""
    return tfidf.idf_weights(_term_counts(spark, data_dir)).drop("articles")


IDF_WEIGHTS_SQL = (
    f"WITH {tfidf_ctes()} SELECT bucket, doc_freq, idf FROM bucket_weights"
)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the articles' TF-IDF vectors and the IDF weights, and return one row per vector entry."""
    snapshot = publish_tfidf(
        SiteTables(spark, data_dir).news, create_scratch_dir(spark, "tfidf")
    )
    weights = tfidf.postings(snapshot.read("article_vectors"), "features", "weight")
    return weights.select("news_id", "bucket", "category", "weight")


TFIDF_FEATURES_SQL = f"""WITH {tfidf_ctes()}
SELECT news_id, bucket, category, weight FROM weights JOIN news USING (news_id)"""


def history_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article in a user's history with its category and TF-IDF values."""
    site = SiteTables(spark, data_dir)
    history_features = tfidf.history_features(
        site.user_clicks.select(*USER_NEWS_KEY), tfidf.tfidf(site.news).features
    )
    return history_features.drop("feature_vector")


HISTORY_FEATURE_VECTORS_SQL = f"""WITH {tfidf_ctes()},
listed AS (SELECT news_id, list(weight ORDER BY bucket) AS weights FROM weights GROUP BY news_id)
SELECT user_id, news_id, category, coalesce(weights, []) AS feature_values
FROM user_clicks JOIN news USING (news_id) LEFT JOIN listed USING (news_id)"""


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bucket's distinct token count and most frequent token, to check there are enough hash buckets."""
    return tfidf.hash_collisions(SiteTables(spark, data_dir).news)


HASH_COLLISION_REPORT_SQL = f"""WITH {tfidf_ctes()}
SELECT bucket, count(*) AS distinct_tokens, sum(uses)::BIGINT AS occurrences,
    first(token ORDER BY uses DESC, encode(token)) AS top_token, max(uses) AS top_occurrences
FROM (SELECT token, count(*) AS uses FROM tokens GROUP BY token) JOIN buckets USING (token) GROUP BY bucket"""
