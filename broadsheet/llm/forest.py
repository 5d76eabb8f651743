"""A random forest trained with MLlib and evaluated as a native SQL expression."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as one SQL expression per tree, over the feature columns."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        num_trees: int,
        max_depth: int,
        seed: int,
    ) -> "Forest":
        """Train each tree on a bootstrap sample, considering a random sqrt(n) of the n features at each split.

        A regressor works here because, with 0/1 labels, variance ranks splits the same way as Gini impurity and a
        leaf's mean is its fraction of positive labels.
        """
        estimator = RandomForestRegressor(
            labelCol=label_col, numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        estimator.setMinInstancesPerNode(2).setFeatureSubsetStrategy("sqrt")
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(df)
        return cls.of(estimator.fit(assembled), feature_cols)

    @classmethod
    def of(
        cls, model: RandomForestRegressionModel, feature_cols: Sequence[str]
    ) -> "Forest":
        """Convert a fitted MLlib model whose feature vector was assembled from `feature_cols`."""
        return cls(
            tuple(
                _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_cols)
                for tree in model.trees
            )
        )

    def probability(self) -> Column:
        """Return the positive-class probability, averaged over all trees."""
        predictions = F.array(*map(F.expr, self.trees))
        return F.aggregate(predictions, F.lit(0.0), lambda acc, x: acc + x) / len(
            self.trees
        )


def _subtree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Parse the next subtree of a `toDebugString` dump into SQL: a prediction, or `If <subtree> Else <subtree>`."""
    line = next(lines).strip()
    if not (split := _SPLIT_PATTERN.match(line)):
        return f"{line.removeprefix('Predict: ')}D"
    left_sql = _subtree_to_sql(lines, feature_cols)
    next(lines)
    return f"IF({feature_cols[int(split[1])]} <= {split[2]}D, {left_sql}, {_subtree_to_sql(lines, feature_cols)})"
