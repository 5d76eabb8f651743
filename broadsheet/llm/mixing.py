"""Sample a corpus to meet token targets by source, language and topic simultaneously, using only DataFrame functions.

Documents are aggregated into cells (strata), one per combination of values. Iterative proportional fitting (raking)
scales the cell weights to each column's targets in turn until they converge. A cell's weight, capped at 1, is the
sampling probability of its documents, so sampling is without replacement.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.tables import (
    draw,
    join_by_size,
    deduplicate_by_id,
    select_document_texts,
)
from broadsheet.llm.words import FAST_WORD_PATTERN
from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize
from broadsheet.sources.tables import constant_table


@dataclass(frozen=True)
class TemperatureTarget:
    """Targets proportional to each value's token count raised to `exponent`: 1 keeps the corpus mix, 0 is uniform."""

    exponent: float


# Either a temperature rule or a weight per value. Values missing from a mapping, including null (`None`), are excluded.
Target = TemperatureTarget | Mapping[str | None, float]

TARGETS: Mapping[str, Target] = {
    "source": TemperatureTarget(0.3),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.9),
}
TOKEN_SHARE = 0.6

# Keywords for each topic, used for corpora without a topic column.
TOPIC_WORDS = {
    "legal": [
        "license",
        "licensed",
        "copyright",
        "rights",
        "liability",
        "warranty",
        "court",
        "contract",
    ],
    "software": [
        "token",
        "password",
        "function",
        "server",
        "database",
        "compiler",
        "config",
        "software",
    ],
    "science": [
        "theorem",
        "experiment",
        "hypothesis",
        "protein",
        "molecule",
        "equation",
        "species",
    ],
    "web": ["http", "https", "www", "com", "org", "email", "login", "subscribe"],
}

# Up to this many cells are raked in one task, several sweeps per job. Larger inputs use joins and get the same weights.
CELLS_IN_ONE_TASK = 200_000
_SWEEPS_PER_CHECK = 4
# Cap the weights, because conflicting targets would drive them to infinity.
_HEAVIEST = 1e6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """A corpus sample, with diagnostics on how closely its weights meet the targets."""

    # doc_id, the raked columns, n_tokens, probability, sampled
    documents: DataFrame
    # side_0, side_1, ... (one join key per raked column), probability
    cells: DataFrame
    # column, value, available_tokens, target_tokens, expected_tokens
    marginals: DataFrame
    converged: bool


def classify_topic(
    tokens: Column, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> Column:
    """Return the topic with the most distinct keywords in `tokens` (first listed on ties), or `general` if no match."""
    candidates = [
        F.struct(
            F.lit(0).alias("hits"),
            F.lit(1).alias("order"),
            F.lit("general").alias("topic"),
        )
    ]
    for order, (topic, keywords) in enumerate(topic_words.items()):
        hits = F.size(F.array_intersect(tokens, F.lit(list(keywords))))
        candidates.append(
            F.struct(
                hits.alias("hits"),
                F.lit(-order).alias("order"),
                F.lit(topic).alias("topic"),
            )
        )
    return F.array_max(F.array(*candidates)).topic


def profile(
    documents: DataFrame, topic: str | Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Return `doc_id, source, lang, topic, n_tokens` for each document, counting every word of its text as a token.

    `topic` is either a column name or a mapping from each topic to its lowercase keywords; see `classify_topic`.
    Null and empty texts have 0 tokens and match no keywords.
    """
    return _add_profile_columns(documents, topic).select(
        "doc_id", "source", "lang", "topic", "n_tokens"
    )


def build_mixture(
    profiles: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
) -> Mixture:
    """Sample `token_share` of all tokens from `profiles`, which has `doc_id`, `n_tokens` and the columns of `targets`.

    Values are compared as strings, and null is treated as a regular value. A value with fewer tokens than its target
    is included in full, and the shortfall is redistributed proportionally among the others. Raking stops when every
    marginal total is within the relative `tolerance` of its target. If the targets conflict, it stops after
    `max_sweeps` with `converged` set to False.

    Null and negative counts are treated as 0 tokens; these documents are sampled like the rest of their cell. The
    random draw depends only on `doc_id` and `seed`. See `broadsheet.llm.tables` for how null and duplicate ids are
    handled. Empty input returns no rows.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "name at least one column, and a token_share above 0 and at most 1"
        )
    value_cols = (F.col(name).cast("string") for name in targets)
    n_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    documents = materialize(
        deduplicate_by_id(profiles, content="n_tokens").select(
            "doc_id", *value_cols, n_tokens
        ),
        "token-counts",
    )
    keys = _stratum_keys(targets)
    key_cols = list(keys)

    cells = materialize(
        documents.withColumns(keys)
        .groupBy(*key_cols)
        .agg(F.sum("n_tokens").alias("tokens")),
        "cells",
    )
    budget = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = _with_token_targets(
        cells, dict(zip(key_cols, targets.values())), budget
    ).withColumn("weight", F.lit(token_share))
    raked, converged = _rake_weights(
        materialize(cells, "cell-goals"), key_cols, tolerance, max_sweeps
    )
    if not converged:
        log.warning(
            "the targets do not hold together after %d sweeps; see the mixture's marginals",
            max_sweeps,
        )

    probabilities = raked.select(*key_cols, "probability")
    marginals = _compute_marginals(raked, dict(zip(key_cols, targets)))
    return Mixture(
        _add_sample_flags(documents, probabilities, targets, seed),
        probabilities,
        marginals,
        converged,
    )


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    token_share: float = TOKEN_SHARE,
    topic: str | Mapping[str, Sequence[str]] = TOPIC_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents `build_mixture` samples from their `profile`. Reads them twice and never shuffles text."""
    cells = build_mixture(profile(documents, topic), targets, token_share, seed).cells
    profiled = _add_profile_columns(
        documents, topic, F.struct("*").alias("document")
    ).select("doc_id", *targets, "document")
    return (
        _add_sample_flags(profiled, cells, targets, seed)
        .filter("sampled")
        .select("document.*")
    )


def _add_profile_columns(
    documents: DataFrame, topic: str | Mapping[str, Sequence[str]], *extra_cols: Column
) -> DataFrame:
    topic_cols = [F.col(topic).alias("topic")] if isinstance(topic, str) else []
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(FAST_WORD_PATTERN), 0
    )
    tokenised = select_document_texts(
        documents, "source", "lang", *topic_cols, *extra_cols
    ).withColumn("tokens", tokens)
    with_counts = tokenised.withColumn("n_tokens", F.size("tokens").cast("long"))
    if topic_cols:
        return with_counts
    matched_keywords = F.array_intersect(
        "tokens", F.lit([word for keywords in topic.values() for word in keywords])
    )
    return with_counts.withColumn("marks", matched_keywords).withColumn(
        "topic", classify_topic(F.col("marks"), topic)
    )


def _add_sample_flags(
    df: DataFrame, cells: DataFrame, targets: Mapping[str, Target], seed: int
) -> DataFrame:
    """Add each row's sampling `probability` (0 for cells excluded by the targets) and a `sampled` flag."""
    keys = _stratum_keys(targets)
    weighted = join_by_size(df.withColumns(keys), cells, list(keys), "left")
    probability = F.coalesce("probability", F.lit(0.0))
    return weighted.select(
        *df.columns,
        probability.alias("probability"),
        (draw(seed, "doc_id") < probability).alias("sampled"),
    )


def _stratum_keys(targets: Mapping[str, Target]) -> dict[str, Column]:
    return {
        f"side_{i}": _key(F.col(name).cast("string")) for i, name in enumerate(targets)
    }


def _key(value: Column) -> Column:
    """Encode a value as a non-null string for use as a null-safe join key."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def _with_token_targets(
    cells: DataFrame, targets: Mapping[str, Target], budget: float
) -> DataFrame:
    """Filter to the cells allowed by every target, and add each key column's token target as `<key_col>_goal`."""
    explicit_weights = {}
    for key_col, target in targets.items():
        if not isinstance(target, TemperatureTarget):
            rows = (
                (value, float(weight)) for value, weight in target.items() if weight > 0
            )
            lookup = constant_table(
                cells.sparkSession, "value string, weight double", rows
            )
            explicit_weights[key_col] = F.broadcast(
                lookup.select(_key(F.col("value")).alias(key_col), "weight")
            )
            cells = cells.join(explicit_weights[key_col], key_col, "left_semi")
    allowed_cells = cells
    for key_col, target in targets.items():
        totals = allowed_cells.groupBy(key_col).agg(F.sum("tokens").alias("available"))
        if isinstance(target, TemperatureTarget):
            weights = totals.withColumn(
                "weight", F.pow(F.greatest("available", F.lit(1)), target.exponent)
            )
        else:
            weights = totals.join(explicit_weights[key_col], key_col)
        weights = materialize(weights, "target-weights")
        target_tokens = F.least(
            F.col("available"), F.col("weight") * _water_filling_level(weights, budget)
        )
        cells = join_by_size(
            cells,
            weights.select(key_col, target_tokens.alias(f"{key_col}_goal")),
            key_col,
        )
    return cells


def _water_filling_level(weights: DataFrame, budget: float) -> float:
    """Return the tokens per unit of `weight` that exhaust the budget, capping each value at its `available` tokens."""
    level = 0.0
    while True:
        is_capped = F.col("available") <= F.col("weight") * level
        sums = F.sum(F.when(is_capped, F.col("available"))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_tokens, uncapped_weight = weights.agg(*sums).first()
        if not uncapped_weight or (
            next_level := (budget - (capped_tokens or 0)) / uncapped_weight
        ) <= level * (1 + 1e-12):
            return level
        level = next_level


def _rake_weights(
    cells: DataFrame, key_cols: list[str], tolerance: float, max_sweeps: int
) -> tuple[DataFrame, bool]:
    """Rake over the key columns until a full sweep finds every marginal total within `tolerance` of its target."""
    single_partition = cells.count() <= CELLS_IN_ONE_TASK
    steps = [
        _make_scaling_step(key_col, key_cols, single_partition) for key_col in key_cols
    ]
    cells = cells.withColumn("miss", F.lit(0.0))
    converged = False
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        cells = cells.coalesce(1) if single_partition else cells
        for step in steps * min(_SWEEPS_PER_CHECK, max_sweeps - completed_sweeps):
            cells = step(cells)
        cells = materialize(cells, "raked-cells")
        if converged := (cells.agg(F.max("miss")).first()[0] or 0) <= tolerance:
            break
    return cells.withColumn("probability", F.least("weight", F.lit(1.0))), converged


def _make_scaling_step(
    side: str, key_cols: list[str], single_partition: bool
) -> Callable[[DataFrame], DataFrame]:
    """Build the raking step for key column `side`, scaling each value's cell weights by one factor towards its target.

    Only cells with weight below 1 respond to a small change, so the factor is sized for them to absorb the residual.
    A decrease is limited to the square of the standard raking factor. Weights above 1 are preserved so that a decrease
    for the next column does not undo this column's adjustment. `miss` is the maximum relative error seen in the sweep.
    """
    weight = F.col("weight")
    target = F.col(f"{side}_goal")
    expected = F.col("expected")
    sampled_tokens = F.least(weight, F.lit(1.0)) * F.col("tokens")
    sums = {
        "expected": F.sum(sampled_tokens),
        "free": F.sum(F.when(weight < 1, sampled_tokens)),
    }
    window_sums = {
        name: total.over(Window.partitionBy(side)) for name, total in sums.items()
    }
    min_factor = F.when(target < expected, F.pow(target / expected, 2)).otherwise(1.0)
    factor = F.greatest(1 + F.try_divide(target - expected, "free"), min_factor)
    relative_error = F.abs(F.try_divide(target - expected, target))
    updates = {
        "weight": F.least(weight * factor, F.lit(_HEAVIEST)),
        "miss": (
            relative_error
            if side == key_cols[0]
            else F.greatest("miss", relative_error)
        ),
    }

    def scale_weights(cells: DataFrame) -> DataFrame:
        if single_partition:
            return cells.withColumns(window_sums).withColumns(updates)
        totals = cells.groupBy(side).agg(
            *(total.alias(name) for name, total in sums.items())
        )
        return materialize(
            skew_join(cells, totals, side).withColumns(updates).drop(*sums),
            "raked-cells",
        )

    return scale_weights


def _compute_marginals(cells: DataFrame, names: Mapping[str, str]) -> DataFrame:
    marginal_structs = [
        F.struct(
            F.lit(name).alias("column"),
            F.when(F.col(key_col) != "", F.substr(F.col(key_col), F.lit(2))).alias(
                "value"
            ),
            F.col(f"{key_col}_goal").alias("goal"),
        )
        for key_col, name in names.items()
    ]
    return (
        cells.select("tokens", "probability", F.inline(F.array(*marginal_structs)))
        .groupBy("column", "value")
        .agg(
            F.sum("tokens").alias("available_tokens"),
            F.max("goal").alias("target_tokens"),
            F.sum(F.col("tokens") * F.col("probability")).alias("expected_tokens"),
        )
    )
