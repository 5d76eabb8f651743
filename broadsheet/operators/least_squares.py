"""ALS half-step: solve for one side's factor vectors while holding the other side fixed.

Ratings are partitioned into blocks twice, by user and by article, and each block is stored as one row of arrays. A
half-step solves one side's blocks and sends each updated vector once to every block on the other side that has a
rating referencing it.

A vector's normal equations are sums over its ratings, called its *moments*. The ratings of a hot user or article can
therefore be salted across several blocks, which emit partial moments (`shares`) for the receiving blocks to sum and
solve. Neither salting nor the number of blocks affects the vectors, so the model is the same at any scale.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from broadsheet.operators.search.stored import read_blocks, readable_in_tasks
from broadsheet.schemas import USER_NEWS_KEY
from broadsheet.sources.scratch import materialize
from broadsheet.sources.tables import constant_table

MOST_RATINGS_PER_BLOCK = 2_000_000
FEWEST_RATINGS_PER_BLOCK = 40_000

OTHER_SIDE = dict(zip(USER_NEWS_KEY, reversed(USER_NEWS_KEY)))

_IDS_PER_STEP = 2**12
_RATINGS_PER_STEP = 2**15
_BLOCK = """side string, block int, ids array<long>, counts array<long>, split array<boolean>, other_ids array<long>,
    others array<int>, ratings array<float>, routes array<long>"""
# Holds the `features` of `ids` and one block's partial `moments` for `split_ids`, both flattened in row-major order.
_MESSAGE = "block int, ids array<long>, features array<float>, split_ids array<long>, moments array<double>"
_SOLVED = (
    "id long, ratings long, features array<float>, squared_error double, penalty double"
)


class _Block(NamedTuple):
    """A block of `ratings` grouped by ascending `ids`, with `counts` giving the number of ratings per id.

    `others` holds each rating's index into `other_ids`. Each route is encoded as `block * len(ids) + index` and means
    that the given block on the other side needs the vector of the unsplit id at that index.
    """

    ids: np.ndarray
    counts: np.ndarray
    split: np.ndarray
    other_ids: np.ndarray
    others: np.ndarray
    ratings: np.ndarray
    routes: np.ndarray


class RatingBlocks:
    """Ratings partitioned into blocks for solving either side.

    An id with more than `split_above` ratings is split across blocks. The default is half the average block size, so
    at most two ids per block and side can be hot.
    """

    def __init__(self, ratings: DataFrame, split_above: int | None = None):
        spark = ratings.sparkSession
        num_ratings = ratings.count()
        target_parallelism = min(
            spark.sparkContext.defaultParallelism,
            num_ratings // FEWEST_RATINGS_PER_BLOCK,
        )
        self._count = max(
            math.ceil(num_ratings / MOST_RATINGS_PER_BLOCK), target_parallelism, 1
        )
        split_above = split_above or math.ceil(num_ratings / self._count / 2)
        ids = F.array(
            *(
                F.struct(F.lit(side).alias("side"), F.col(side).alias("id"))
                for side in USER_NEWS_KEY
            )
        )
        counts = ratings.select(F.inline(ids)).groupBy("side", "id").count()
        hot_keys = counts.where(F.col("count") > split_above).collect()
        self._split_ids = {
            side: [key for key_side, key, _ in hot_keys if key_side == side]
            for side in USER_NEWS_KEY
        }

        assigned = ratings.select(
            *(F.col(side).cast("long") for side in USER_NEWS_KEY),
            F.col("rating").cast("float"),
        )
        for side in USER_NEWS_KEY:
            salt_counts = [
                (key, math.ceil(count / split_above))
                for key_side, key, count in hot_keys
                if key_side == side
            ]
            salt_lookup = F.broadcast(
                constant_table(spark, f"{side} long, parts long", salt_counts)
            )
            assigned = (
                assigned.join(salt_lookup, side, "left")
                if salt_counts
                else assigned.withColumn("parts", F.lit(None))
            )
            salt = F.coalesce(
                F.pmod(F.xxhash64(*USER_NEWS_KEY), F.col("parts")), F.lit(0)
            )
            block = F.pmod(F.hash(side) + salt, F.lit(self._count)).cast("int")
            assigned = assigned.withColumns(
                {f"{side}_block": block, f"{side}_split": F.isnotnull("parts")}
            ).drop("parts")
        stack_args = (
            f"'{own}', {own}_block, {own}, {own}_split, {other}_block, {other}"
            for own, other in OTHER_SIDE.items()
        )
        stack_cols = "side, block, id, split, other_block, other_id"
        stacked = assigned.selectExpr(
            f"stack(2, {', '.join(stack_args)}) AS ({stack_cols})", "rating"
        )
        self._blocks = materialize(
            self._by_block(stacked, "side").applyInArrow(_pack_block, _BLOCK),
            "rating-blocks",
        )
        block_paths = self._blocks.select("side", "block", "_metadata.file_path")
        self._files = block_paths.collect() if readable_in_tasks(spark) else None

    def ids(self, side: str) -> DataFrame:
        """Return every `id` on one side. A split id appears once per block that contains it."""
        return self._of(side).select(F.explode("ids").alias("id"))

    def send(self, side: str, vectors: DataFrame) -> DataFrame:
        """Route one side's `vectors` (`id`, `features`) to the blocks on the other side that need them.

        Each vector is shuffled to its own block, which builds one message per destination block. Vectors of split ids
        are replicated to all blocks.
        """
        vectors = vectors.selectExpr(
            "id::long AS id", "features::array<float> AS features"
        )
        assigned = vectors.withColumn("block", F.pmod(F.hash("id"), F.lit(self._count)))
        routes = self._of(side).select("block", "ids", "routes")
        messages = (
            self._by_block(routes)
            .cogroup(self._by_block(assigned))
            .applyInArrow(_route_vectors, _MESSAGE)
        )
        if not self._split_ids[side]:
            return messages
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(self._count - 1)))
        replicated = vectors.where(F.col("id").isin(self._split_ids[side])).withColumn(
            "block", all_blocks
        )
        return messages.union(to_messages(replicated))

    def solve_and_send(
        self, side: str, received: DataFrame, rank: int, reg: float
    ) -> DataFrame:
        """Solve `side` from the `received` vectors and route the results to the other side's blocks."""
        return self._half_step(
            side,
            received,
            rank,
            reg,
            partial(_route_solutions, rank=rank, blocks=self._count),
            _MESSAGE,
        )

    def solve(self, side: str, received: DataFrame, rank: int, reg: float) -> DataFrame:
        """Solve `side` from the `received` vectors and return `id`, `ratings` and `features` for every id.

        Each vector minimises its sum of squared errors plus `reg` x `ratings` x its squared norm. `squared_error` is
        that sum, and `penalty` is `reg` x the squared norms of both vectors, summed over the id's ratings.
        """
        results = self._half_step(
            side,
            received,
            rank,
            reg,
            _with_partial_moments,
            f"{_SOLVED}, moments array<double>",
        )
        solved = materialize(results, "factors")
        if not self._split_ids[side]:
            return solved.drop("moments")

        def solve_split_id(shares: pa.Table) -> pa.Table:
            return _solve_from_partial_moments(
                shares["id"].to_numpy(), _flatten_to_numpy(shares["moments"]), rank, reg
            )

        split_factors = (
            solved.where("size(moments) > 0")
            .groupBy("id")
            .applyInArrow(solve_split_id, _SOLVED)
        )
        return (
            solved.where("size(moments) = 0")
            .drop("moments")
            .union(materialize(split_factors, "factors"))
        )

    def _of(self, side: str) -> DataFrame:
        return self._blocks.where(F.col("side") == side)

    def _by_block(self, df: DataFrame, *extra_keys: str) -> GroupedData:
        return (
            df.toDF(*df.columns)
            .repartitionById(self._count, "block")
            .groupBy("block", *extra_keys)
        )

    def _half_step(
        self,
        side: str,
        received: DataFrame,
        rank: int,
        reg: float,
        finalize: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        def solve_block(stored: pa.Table, messages: pa.Table) -> pa.Table:
            block = _Block(
                *(_flatten_to_numpy(stored[name]) for name in _Block._fields)
            )
            return finalize(block, *_solve_block(block, messages, rank, reg))

        if self._files is None:
            return (
                self._by_block(self._of(side))
                .cogroup(self._by_block(received))
                .applyInArrow(solve_block, schema)
            )
        files_by_block = {
            block_id: [path]
            for block_side, block_id, path in self._files
            if block_side == side
        }
        empty_block = to_arrow_schema(self._blocks.schema).empty_table()

        # Each task reads its block directly from storage to avoid reshuffling the ratings on every half-step.
        def read_and_solve(messages: pa.Table) -> pa.Table:
            stored = read_blocks(
                files_by_block.get(messages["block"][0].as_py(), []), 1
            )
            return solve_block(
                next(
                    (row for row in stored if row["side"][0].as_py() == side),
                    empty_block,
                ),
                messages,
            )

        return self._by_block(received).applyInArrow(read_and_solve, schema)


def to_messages(vectors: DataFrame) -> DataFrame:
    """Convert `block, id, features` rows to the message schema that blocks receive."""
    empty_split_cols = (
        "array()::array<long> AS split_ids",
        "array()::array<double> AS moments",
    )
    return vectors.selectExpr(
        "block",
        "array(id) AS ids",
        "features::array<float> AS features",
        *empty_split_cols,
    )


def _pack_block(ratings: pa.Table) -> pa.Table:
    order = (
        pc.sort_indices(ratings, [("id", "ascending"), ("other_id", "ascending")])
        .to_numpy()
        .view(np.int64)
    )

    def get_sorted_column(name: str) -> np.ndarray:
        return ratings[name].to_numpy()[order]

    ids, starts, counts = np.unique(
        get_sorted_column("id"), return_index=True, return_counts=True
    )
    other_ids = _sorted_unique(ratings["other_id"].to_numpy())
    other_indices = np.searchsorted(other_ids, get_sorted_column("other_id")).astype(
        np.int32
    )
    is_split = get_sorted_column("split")
    id_indices = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
    routes = _sorted_unique(
        (get_sorted_column("other_block").astype(np.int64) * len(ids) + id_indices)[
            ~is_split
        ]
    )
    block = _Block(
        ids,
        counts,
        is_split[starts],
        other_ids,
        other_indices,
        get_sorted_column("rating"),
        routes,
    )
    arrays = {
        name: _matrix_to_list_array(array[None])
        for name, array in block._asdict().items()
    }
    return pa.table(
        {"side": ratings["side"][:1], "block": ratings["block"][:1], **arrays}
    )


def _solve_block(
    block: _Block, messages: pa.Table, rank: int, reg: float
) -> tuple[pa.Table, np.ndarray]:
    """Return a solved row for each id in a block, and the partial moments of its split ids.

    The solved row of a split id is not valid, since it covers only this block's ratings.
    """
    split_factors = _solve_from_partial_moments(
        _flatten_to_numpy(messages["split_ids"]),
        _flatten_to_numpy(messages["moments"]),
        rank,
        reg,
    )
    fixed_ids = np.concatenate(
        [_flatten_to_numpy(messages["ids"]), split_factors["id"].to_numpy()]
    )
    fixed_factors = np.concatenate(
        [
            _flatten_to_numpy(messages["features"]),
            _flatten_to_numpy(split_factors["features"]),
        ]
    ).reshape(-1, rank)
    factor_indices = pc.index_in(block.other_ids, pa.array(fixed_ids)).to_numpy()

    starts = np.cumsum(block.counts) - block.counts
    batch_ids = starts // _RATINGS_PER_STEP + np.arange(len(starts)) // _IDS_PER_STEP
    solved = [split_factors[:0]]
    partial_moments = [np.zeros((0, _moment_count(rank)))]
    for _, batch_offset, batch_size in zip(
        *np.unique(batch_ids, return_index=True, return_counts=True)
    ):
        batch = slice(batch_offset, batch_offset + batch_size)
        rating_starts, rating_counts = starts[batch], block.counts[batch]
        rows = slice(rating_starts[0], rating_starts[-1] + rating_counts[-1])
        batch_factors = fixed_factors.take(
            factor_indices[block.others[rows]], axis=0
        ).T.astype(float, order="C")
        # Append the rating to the vector so that one symmetric matrix holds both sides of the normal equations.
        terms = [*batch_factors, block.ratings[rows].astype(float)]
        sums = [
            np.add.reduceat(terms[i] * terms[j], rating_starts - rating_starts[0])
            for i, j in zip(*np.triu_indices(rank + 1))
        ]
        moments = np.array([rating_counts, *sums]).T
        solved.append(_solve_normal_equations(block.ids[batch], moments, rank, reg))
        partial_moments.append(moments[block.split[batch]])
    return pa.concat_tables(solved), np.concatenate(partial_moments)


def _route_solutions(
    block: _Block, solved: pa.Table, shares: np.ndarray, rank: int, blocks: int
) -> pa.Table:
    features = _flatten_to_numpy(solved["features"]).reshape(-1, rank)
    return _build_messages(
        block.ids, features, block.routes, block.ids[block.split], shares, blocks
    )


def _route_vectors(stored: pa.Table, vectors: pa.Table) -> pa.Table:
    """Build messages from a block's `vectors`. A split id's vector may be missing, as only one of its blocks gets it."""
    ids = _flatten_to_numpy(stored["ids"])
    routes = _flatten_to_numpy(stored["routes"])
    block_vectors = vectors["features"].take(pc.index_in(ids, vectors["id"]))
    has_vector = np.asarray(pc.is_valid(block_vectors), bool)
    rank = pc.max(pc.list_value_length(block_vectors)).as_py() or 0
    features = np.zeros((len(ids), rank), np.float32)
    features[has_vector] = _flatten_to_numpy(block_vectors).reshape(
        has_vector.sum(), rank
    )
    return _build_messages(
        ids, features, routes[has_vector[routes % len(ids)]], ids[:0], np.zeros(0), 0
    )


def _build_messages(
    ids: np.ndarray,
    features: np.ndarray,
    routes: np.ndarray,
    split_ids: np.ndarray,
    shares: np.ndarray,
    blocks: int,
) -> pa.Table:
    """Build one message per block whose ratings reference any of the vectors. Partial moments go to all `blocks`."""
    route_blocks, id_indices = np.divmod(routes, len(ids))
    target_blocks = np.arange(blocks) if len(shares) else np.unique(route_blocks)
    offsets = np.append(np.searchsorted(route_blocks, target_blocks), len(id_indices))
    return pa.table(
        {
            "block": target_blocks.astype(np.int32),
            "ids": _to_list_array(ids[id_indices], offsets),
            "features": _to_list_array(
                features[id_indices].ravel(), offsets * features.shape[1]
            ),
            "split_ids": _matrix_to_list_array(
                np.tile(split_ids, (len(target_blocks), 1))
            ),
            "moments": _matrix_to_list_array(
                np.tile(shares.ravel(), (len(target_blocks), 1))
            ),
        }
    )


def _with_partial_moments(
    block: _Block, solved: pa.Table, shares: np.ndarray
) -> pa.Table:
    offsets = np.append(0, np.cumsum(block.split)) * shares.shape[1]
    return solved.append_column("moments", _to_list_array(shares.ravel(), offsets))


def _solve_from_partial_moments(
    ids: np.ndarray, shares: np.ndarray, rank: int, reg: float
) -> pa.Table:
    unique_ids, id_indices = np.unique_inverse(ids)
    moments = np.zeros((len(unique_ids), _moment_count(rank)))
    np.add.at(moments, id_indices, shares.reshape(-1, moments.shape[1]))
    return _solve_normal_equations(unique_ids, moments, rank, reg)


def _moment_count(rank: int) -> int:
    """Return the number of moments: the rating count plus the upper triangle of the (vector, rating) Gram matrix."""
    return 1 + (rank + 1) * (rank + 2) // 2


def _solve_normal_equations(
    ids: np.ndarray, moments: np.ndarray, rank: int, reg: float
) -> pa.Table:
    counts = moments[:, 0]
    products = np.empty((len(ids), rank + 1, rank + 1))
    rows, columns = np.triu_indices(rank + 1)
    products[:, rows, columns] = products[:, columns, rows] = moments[:, 1:]
    gram = products[:, :rank, :rank]
    rhs = products[:, :rank, rank]
    rating_squares = products[:, rank, rank]

    vectors = np.linalg.solve(
        gram + reg * counts[:, None, None] * np.eye(rank), rhs[..., None]
    )[..., 0]
    squared_error = (
        rating_squares
        - (vectors * rhs).sum(axis=1)
        - reg * counts * (vectors**2).sum(axis=1)
    )
    penalty = reg * (
        counts * (vectors**2).sum(axis=1) + np.trace(gram, axis1=1, axis2=2)
    )
    columns = [
        ids,
        counts.astype(np.int64),
        _matrix_to_list_array(vectors.astype(np.float32)),
        squared_error.clip(0),
        penalty,
    ]
    return pa.table(
        columns, names=["id", "ratings", "features", "squared_error", "penalty"]
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the unique values by sorting, which uses far less memory than the hash table in `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return _to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
