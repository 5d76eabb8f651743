"""Queries for training, evaluating and applying the collaborative filtering model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.vectors import is_valid_vector
from broadsheet.operators import als, collaborative
from broadsheet.operators.evaluation import later_reactions
from broadsheet.operators.lists import flatten_recommendations
from broadsheet.plans import models
from broadsheet.plans.recommend import publish_collaborative, publish_predictions
from broadsheet.queries.shared_sql import RATING_EXPR
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import materialize, create_scratch_dir
from broadsheet.sources.tables import SiteTables

EMBEDDING_LENGTH = 64


def reaction_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse rating matrix used to train the model."""
    return als.reaction_ratings(SiteTables(spark, data_dir).user_clicks)


REACTION_RATINGS_SQL = (
    f"SELECT user_id, news_id, {RATING_EXPR} AS rating FROM user_clicks"
)


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ALS model, and return its user and article factors."""
    snapshot = models.publish_factor_model(
        SiteTables(spark, data_dir).user_clicks, create_scratch_dir(spark, "model")
    )
    return models.load_factor_model(snapshot).factors()


def als_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS until convergence and return the loss after each iteration."""
    snapshot = models.publish_converged_model(
        SiteTables(spark, data_dir).user_clicks, create_scratch_dir(spark, "model")
    )
    return snapshot.read("training_progress")


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error on held-out later reactions for each rank and regularization, and save the best model."""
    site = SiteTables(spark, data_dir)
    snapshot = models.tune_factor_model(
        site.user_clicks, site.feedback, site.news, create_scratch_dir(spark, "model")
    )
    return snapshot.read("tuning_report")


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out later reactions with predictions from a model trained on the stored reactions."""
    site = SiteTables(spark, data_dir)
    holdout = materialize(
        als.reaction_ratings(
            later_reactions(site.feedback, site.news, site.user_clicks)
        ),
        "later",
    )
    return als.train_als(als.reaction_ratings(site.user_clicks)).predict(holdout)


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feedback log into a saved model; return the updated user factors and the frozen article factors."""
    site = SiteTables(spark, data_dir)
    target = create_scratch_dir(spark, "model")
    models.publish_factor_model(site.user_clicks, target)
    snapshot = models.fold_in_feedback(
        site.feedback, site.news, site.user_clicks, target
    )
    return als.FactorModel(
        snapshot.read("refreshed_users"), snapshot.read("news_factors")
    ).factors()


def als_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 predictions for each user with ratings, with the actual rating for articles already seen."""
    reactions = SiteTables(spark, data_dir).user_clicks
    predictions = publish_predictions(
        reactions, create_scratch_dir(spark, "predictions")
    ).read("predicted_lists")
    return flatten_recommendations(predictions).join(
        als.reaction_ratings(reactions), USER_NEWS_KEY, "left"
    )


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 predictions, with already seen articles filtered out."""
    site = SiteTables(spark, data_dir)
    snapshot = publish_collaborative(
        site.users, site.user_clicks, create_scratch_dir(spark, "collaborative")
    )
    return snapshot.read("collaborative_recommendations")


def _load_stored_factors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load user factors (even IDs) and article factors (odd IDs) from the `embeddings` table."""
    embeddings = SiteTables(spark, data_dir).embeddings
    vectors = embeddings.filter(is_valid_vector("embedding", EMBEDDING_LENGTH)).toDF(
        "id", "features"
    )
    is_user = F.col("id") % 2 == 0
    return vectors.filter(is_user), vectors.filter(~is_user)


def factor_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 articles using the stored factor vectors. Malformed vectors are ignored."""
    return collaborative.als_top_k(*_load_stored_factors(spark, data_dir))


FACTOR_TOP_K_SQL = """
WITH parts AS (
    SELECT vec_id, unnest(range(64)) AS i, unnest(embedding)::DOUBLE AS value FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)
SELECT u.vec_id AS user_id, n.vec_id AS news_id, sum(u.value * n.value) AS score,
    row_number() OVER (PARTITION BY u.vec_id ORDER BY round(score, 6) DESC, n.vec_id)::INT AS rank
FROM parts u JOIN parts n USING (i) WHERE u.vec_id % 2 = 0 AND n.vec_id % 2 <> 0
GROUP BY u.vec_id, n.vec_id QUALIFY rank <= 10"""


def factor_top_k_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `factor_top_k` without scoring every user-article pair."""
    return collaborative.als_top_k(
        *_load_stored_factors(spark, data_dir), quality=collaborative.FACTOR_QUALITY
    )
