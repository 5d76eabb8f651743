"""Factorise the rating matrix by alternating least squares (ALS) with explicit ratings."""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.reactions import reaction_rating
from broadsheet.operators.least_squares import RatingBlocks
from broadsheet.operators.skew import skew_join
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import iterate, materialize, short_lived_shuffles

FACTOR_COLUMNS = ["id", "ratings", "features"]


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. `reg` is scaled by each vector's rating count, so all vectors are regularised equally."""

    rank: int = 10
    iterations: int = 10
    reg: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class FactorModel:
    """User and article factors, each with `id` (the original 64-bit id), `ratings` (a count) and `features`."""

    users: DataFrame
    news: DataFrame

    def factors(self) -> DataFrame:
        """Return the union of the user and article factors, distinguished by the `side` column."""
        user_factors = self.users.select(F.lit("user").alias("side"), *FACTOR_COLUMNS)
        return user_factors.union(
            self.news.select(F.lit("news").alias("side"), *FACTOR_COLUMNS)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped `prediction` to user-article pairs. Pairs with an unknown user or article are dropped."""
        user_factors = self.users.select(
            F.col("id").alias("user_id"), F.col("features").alias("_taste")
        )
        news_factors = self.news.select(
            F.col("id").alias("news_id"), F.col("features").alias("_traits")
        )
        joined = skew_join(
            skew_join(pairs, user_factors, "user_id"),
            news_factors,
            "news_id",
            like=pairs,
        )
        products = F.zip_with("_taste", "_traits", lambda x, y: x.cast("double") * y)
        return joined.select(
            *pairs.columns,
            F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias(
                "prediction"
            ),
        )


def reaction_ratings(reactions: DataFrame) -> DataFrame:
    """Build the sparse rating matrix: `user_id`, `news_id`, `rating`. Zero ratings are kept and fitted as usual."""
    return reactions.select(*USER_NEWS_KEY, reaction_rating("react").alias("rating"))


class RatingMatrix:
    """Ratings partitioned into blocks for training, reusable across models. See `RatingBlocks` for `split_above`."""

    def __init__(self, ratings: DataFrame, split_above: int | None = None):
        self._spark = ratings.sparkSession
        self._blocks = RatingBlocks(ratings, split_above)

    def fit(
        self, settings: AlsSettings, user_factors: DataFrame | None = None
    ) -> FactorModel:
        """Train a model, initialised from `user_factors` or from random factors determined only by the seed and id.

        Each iteration solves for all article factors and then for all user factors. Only the user factors are kept
        between iterations, so storage requirements do not grow with the number of iterations.
        """
        if settings.iterations < 1:
            raise ValueError(
                f"iterations must be at least 1, got {settings.iterations}"
            )
        blocks = self._blocks
        solver_args = (settings.rank, settings.reg)
        with short_lived_shuffles(self._spark):
            user_factors = iterate(
                partial(self.next_users, settings),
                user_factors,
                settings.iterations - 1,
            )
            news_factors = self.next_news(settings, user_factors)
            return FactorModel(
                blocks.solve(
                    "user_id", blocks.send("news_id", news_factors), *solver_args
                ),
                news_factors,
            )

    def next_users(
        self, settings: AlsSettings, user_factors: DataFrame | None = None
    ) -> DataFrame:
        """Return the user factors after one iteration, without materializing the intermediate article factors."""
        blocks = self._blocks
        solver_args = (settings.rank, settings.reg)
        return blocks.solve(
            "user_id",
            blocks.solve_and_send(
                "news_id", self._start(settings, user_factors), *solver_args
            ),
            *solver_args,
        )

    def next_news(
        self, settings: AlsSettings, user_factors: DataFrame | None = None
    ) -> DataFrame:
        """Return the article factors from the same iteration as `next_users`."""
        solved = self._blocks.solve(
            "news_id", self._start(settings, user_factors), settings.rank, settings.reg
        )
        return solved.select(*FACTOR_COLUMNS)

    def _start(
        self, settings: AlsSettings, user_factors: DataFrame | None
    ) -> DataFrame:
        if user_factors is not None:
            return self._blocks.send("user_id", user_factors)
        random_values = (
            F.xxhash64("id", F.lit(settings.seed), F.lit(index)) / 2.0**63
            for index in range(settings.rank)
        )
        features = F.array(
            *(value * math.sqrt(3 / settings.rank) for value in random_values)
        )
        return self._blocks.send(
            "user_id", self._blocks.ids("user_id").withColumn("features", features)
        )


def train_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit one model on all `ratings`. Empty input produces a model with no factors."""
    return RatingMatrix(ratings).fit(settings)


class IterationMetrics(NamedTuple):
    """Metrics after one iteration. `loss` is the squared error plus regularisation penalty, averaged over ratings."""

    iteration: int
    loss: float
    rmse: float
    converged: bool


def train_until_converged(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(iterations=30),
    tolerance: float = 0.001,
) -> tuple[FactorModel, list[IterationMetrics]]:
    """Train until the relative decrease in loss is below `tolerance`, for at most `settings.iterations` iterations."""
    matrix, user_factors = RatingMatrix(ratings), None
    history: list[IterationMetrics] = []
    while True:
        previous_factors = user_factors
        user_factors = matrix.next_users(settings, user_factors)
        count, squared_error, penalty = user_factors.agg(
            F.sum("ratings"), F.sum("squared_error"), F.sum("penalty")
        ).first()
        if not count:
            break
        loss = (squared_error + penalty) / count
        converged = (
            bool(history) and history[-1].loss - loss < tolerance * history[-1].loss
        )
        history.append(
            IterationMetrics(
                len(history) + 1, loss, math.sqrt(squared_error / count), converged
            )
        )
        if converged or len(history) >= settings.iterations:
            break
    return (
        FactorModel(user_factors, matrix.next_news(settings, previous_factors)),
        history,
    )


def fold_in_users(
    model: FactorModel, ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compute factors for the new and existing users in `ratings`, holding the model's article factors fixed.

    `ratings` must contain all ratings of those users. Ratings of articles that are not in the model are ignored.
    """
    # Materialize both tables because they are read several times and `ratings` may be expensive to compute.
    ratings = materialize(ratings.select(*USER_NEWS_KEY, "rating"), "ratings")
    matched_ratings = skew_join(
        ratings, model.news.select(F.col("id").alias("news_id")), "news_id", "left_semi"
    )
    blocks = RatingBlocks(materialize(matched_ratings, "ratings"))
    solved = blocks.solve(
        "user_id", blocks.send("news_id", model.news), settings.rank, settings.reg
    )
    return solved.select(*FACTOR_COLUMNS)
