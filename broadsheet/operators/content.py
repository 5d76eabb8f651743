"""Content-based recommendations using TF-IDF cosine similarity.

`features` is always a DataFrame of `news_id` and the MLlib vector `features`. Search is exact by default. Setting
`quality` (see `search.top_matches`) enables approximate search, which is needed for large catalogues.
"""

from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.reactions import LIKE
from broadsheet.functions.vectors import from_mllib
from broadsheet.operators.history import user_history
from broadsheet.operators.ordering import top_per_group
from broadsheet.operators.search import matches_by_example, mutual_matches, top_matches
from broadsheet.operators.search.means import mean_vectors
from broadsheet.operators.search.stored import readable_in_tasks
from broadsheet.operators.skew import HotKeys, skew_join
from broadsheet.schemas import USER_NEWS_KEY

# Default number of results per user or per article.
CONTENT_COUNT = 10

# Recommended `quality` for approximate text search.
TEXT_QUALITY = 0.95


def unit_vectors(features: DataFrame, key: str = "news_id") -> DataFrame:
    """Return `key` and the L2-normalised plain `vector`, so dot products are cosines. Zero vectors stay zero."""
    normalised = Normalizer(p=2.0, inputCol="features", outputCol="unit").transform(
        features.select(key, "features")
    )
    return normalised.select(key, from_mllib("unit").alias("vector"))


def content_profiles(
    features: DataFrame, reactions: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Build a profile `vector` for every user, or only for `users`, by averaging their liked articles' unit vectors.

    A profile's dot product with an article's unit vector is that article's mean cosine similarity to the liked
    articles, so one search covers all of a user's likes.
    """
    all_likes = reactions.filter(F.col("react") == LIKE).select(*USER_NEWS_KEY)
    likes = all_likes if users is None else user_history(all_likes, users)
    liked_vectors = skew_join(likes, unit_vectors(features), "news_id", like=all_likes)
    return mean_vectors(liked_vectors, "user_id", HotKeys(all_likes, "user_id"))


def recommend_content(
    users: DataFrame,
    features: DataFrame,
    reactions: DataFrame,
    k: int = CONTENT_COUNT,
    quality: float | None = None,
) -> DataFrame:
    """Return each user's top `k` unseen candidate articles by positive mean cosine similarity to their likes."""
    if quality is None and readable_in_tasks(features.sparkSession):
        history = reactions.select(*USER_NEWS_KEY, F.col("react") == LIKE).toDF(
            "query_id", "item_id", "example"
        )
        articles = features.select("news_id", from_mllib("features")).toDF(
            "item_id", "vector"
        )
        matches = matches_by_example(
            users.select("user_id").toDF("query_id"), history, articles, k
        )
        return matches.toDF(*USER_NEWS_KEY, "score", "rank")
    profiles = content_profiles(features, reactions, users)
    matches = top_matches(
        profiles.toDF("query_id", "vector"),
        unit_vectors(features).toDF("item_id", "vector"),
        k,
        positive_only=True,
        excluded=reactions.select(*USER_NEWS_KEY).toDF("query_id", "item_id"),
        quality=quality,
    )
    return matches.toDF(*USER_NEWS_KEY, "score", "rank")


def find_closest_articles(
    texts: DataFrame,
    key: str,
    features: DataFrame,
    k: int = CONTENT_COUNT,
    quality: float | None = None,
) -> DataFrame:
    """Return the `k` nearest articles for each row of `texts` (`key`, `features`): `key`, `news_id`, `score`, `rank`."""
    queries = unit_vectors(texts, key).toDF("query_id", "vector")
    items = unit_vectors(features).toDF("item_id", "vector")
    return top_matches(queries, items, k, positive_only=True, quality=quality).toDF(
        key, "news_id", "score", "rank"
    )


def find_similar_news(
    features: DataFrame,
    seeds: DataFrame | None = None,
    k: int = CONTENT_COUNT,
    quality: float | None = None,
) -> DataFrame:
    """Return the `k` nearest neighbours of every article, or only `seeds`: `news_id`, `similar_id`, `score`, `rank`."""
    # Fetch k + 1 matches to allow for the self-match. This also lets duplicate articles share one search.
    if seeds is None and quality is None:
        matches = mutual_matches(
            unit_vectors(features).toDF("item_id", "vector"), k + 1
        )
    else:
        queries = (
            features
            if seeds is None
            else features.join(seeds.select("news_id").distinct(), "news_id", "semi")
        )
        matches = find_closest_articles(
            queries.withColumnRenamed("news_id", "seed_id"),
            "seed_id",
            features,
            k + 1,
            quality,
        )
    neighbours = matches.toDF("news_id", "similar_id", "score", "place").filter(
        F.col("news_id") != F.col("similar_id")
    )
    return top_per_group(neighbours, ["news_id"], ["place"], k).drop("place")
