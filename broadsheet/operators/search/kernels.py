"""The arithmetic that runs inside a task, on one block of plain vectors."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.operators.search.outlines import (
    NormSketches,
    group_columns,
    candidate_mask,
    build_norm_sketches,
)

# The most rows, matrix cells and entries that one step holds in memory, and the longest a shortlist may grow.
_STEP_ROWS = 2_048
_STEP_CELLS = 2**22
_STEP_ENTRIES = 2**17
LONGEST_SHORTLIST = 2**22
# Ranking a whole matrix of scores takes about this many arrays of its size.
_RANKING_ARRAYS = 8
# Queries that would fill a larger matrix are unpacked only as they are needed.
_HELD_CELLS = 3 * 2**22
# Products of short vectors are so cheap that a step is fastest if its scores stay in the cache.
_SHORT_VECTOR = 128
_SHORT_STEP_ROWS = 512
# Outlines of items pay for themselves once this many queries use them.
_FEWEST_SIFTED_ROWS = 256
# A query whose outline leaves more than this share of the items is multiplied in full, as it is for the next few steps.
_MOST_SIFTED_SHARE = 1 / 24
_UNSIFTED_STEPS = 3
# Single pairs are multiplied a few at a time, so that their vectors stay in the cache.
_CACHED_CELLS = 2**15

_BEST_FIRST = [
    ("row", "ascending"),
    ("rounded", "descending"),
    ("item_id", "ascending"),
]

# The rows and the columns of some cells of a matrix.
IndexPairs = tuple[np.ndarray, np.ndarray]


class VectorBlock:
    """An Arrow column of plain vectors, held as flat arrays."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray):
        values = pc.struct_field(vectors, "values")
        self.width = pc.max(pc.struct_field(vectors, "size")).as_py() or 1
        self.lengths = pc.list_value_length(values).to_numpy().astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.values = pc.list_flatten(values).to_numpy()
        indices = pc.struct_field(vectors, "indices")
        self.columns = pc.list_flatten(indices).to_numpy()
        if indices.null_count:
            counted = np.arange(len(self.values), dtype=np.int32)
            counted -= np.repeat(self.starts[:-1].astype(np.int32), self.lengths)
            counted[np.repeat(np.asarray(pc.is_valid(indices)), self.lengths)] = (
                self.columns
            )
            self.columns = counted
        self.norms = np.zeros(len(vectors))
        for step in _row_slices(len(self), self.width):
            rows, _, values = self.entries(step)
            self.norms[step] = np.sqrt(
                np.bincount(rows - step.start, values**2, step.stop - step.start)
            )

    def __len__(self) -> int:
        return len(self.lengths)

    def entries(self, step: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, column and value of everything that some rows store."""
        stored = slice(self.starts[step.start], self.starts[step.stop])
        rows = np.repeat(np.arange(step.start, step.stop), self.lengths[step])
        return rows, self.columns[stored], self.values[stored]

    def dense(
        self, step: slice | None = None, dtype: type = np.float64, unit: bool = False
    ) -> np.ndarray:
        """Some or all rows as a matrix; with `unit`, each scaled to length 1."""
        step = step or slice(0, len(self))
        matrix = np.zeros((step.stop - step.start, self.width), dtype)
        for rows, columns, values in map(
            self.entries, _row_slices(len(matrix), self.width, step.start)
        ):
            matrix[rows - step.start, columns] = (
                values / _safe_divisor(self.norms[rows]) if unit else values
            )
        return matrix

    def take(
        self, rows: np.ndarray, dtype: type = np.float64, unit: bool = False
    ) -> np.ndarray:
        """`dense` for any `rows`."""
        matrix = np.zeros((len(rows), self.width), dtype)
        for part in _entry_slices(self.lengths[rows]):
            owner, stored = self._located(rows[part])
            values = self.values[stored]
            norms = _safe_divisor(self.norms[rows[part]])
            matrix[part.start + owner, self.columns[stored]] = (
                values / norms[owner] if unit else values
            )
        return matrix

    def squares(
        self, step: slice, groups: np.ndarray, length: float | None = None
    ) -> np.ndarray:
        """Some rows, divided by a common `length` or else by their own, as sums of squares per group of columns."""
        rows, columns, values = self.entries(step)
        shape = step.stop - step.start, groups.max() + 1
        scaled = values / (length or _safe_divisor(self.norms[rows]))
        sums = np.bincount(
            (rows - step.start) * shape[1] + groups[columns],
            scaled**2,
            shape[0] * shape[1],
        )
        return sums.reshape(shape)

    def _located(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every entry of `rows`, which of them it belongs to and where it is stored."""
        lengths = self.lengths[rows]
        owner = np.repeat(np.arange(len(rows)), lengths)
        return (
            owner,
            np.arange(len(owner))
            + (self.starts[rows] - np.cumsum(lengths) + lengths)[owner],
        )

    def dot(
        self, mine: np.ndarray, matrix: np.ndarray, theirs: np.ndarray
    ) -> np.ndarray:
        """The dot products of rows `mine` with rows `theirs` of `matrix`.

        They are summed in index order, so a pair has the same score in any block and from either side.
        """
        scores = np.empty(len(mine))
        for part in _entry_slices(self.lengths[mine]):
            pair, stored = self._located(mine[part])
            products = (
                self.values[stored] * matrix[theirs[part][pair], self.columns[stored]]
            )
            scores[part] = np.bincount(pair, products, part.stop - part.start)
        return scores

    def add_units(
        self, mine: np.ndarray, matrix: np.ndarray, theirs: np.ndarray
    ) -> None:
        """Add rows `mine`, each scaled to length 1, to rows `theirs` of `matrix`."""
        for part in _entry_slices(self.lengths[mine]):
            pair, stored = self._located(mine[part])
            cells = theirs[part][pair] * matrix.shape[1] + self.columns[stored]
            np.add.at(
                matrix.reshape(-1),
                cells,
                self.values[stored] / _safe_divisor(self.norms[mine[part]])[pair],
            )

    def units(self) -> pa.StructArray:
        """All rows as plain vectors of length 1. Zero vectors stay zero."""
        values = self.values / np.repeat(_safe_divisor(self.norms), self.lengths)
        return _to_vector_structs(self.width, self.starts, self.columns, values)


def running_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce rows of (key, weight, vector), sorted by key, to each key's total weight and weighted mean vector."""
    unfinished = None
    for batch in (part for whole in batches for part in _split_batch_by_entries(whole)):
        means = _compute_batch_means(
            batch
            if unfinished is None
            else pa.concat_batches([unfinished, batch.cast(unfinished.schema)])
        )
        unfinished = means[-1:]
        yield means[:-1]
    if unfinished is not None:
        yield unfinished


def _split_batch_by_entries(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Cut a batch into parts whose vectors store about `_STEP_ENTRIES` values, however long each vector is."""
    lengths = pc.list_value_length(
        pc.struct_field(batch.column(2), "values")
    ).to_numpy()
    return [batch[part] for part in _entry_slices(lengths)]


def _compute_batch_means(batch: pa.RecordBatch) -> pa.RecordBatch:
    block = VectorBlock(batch.column(2))
    weights = batch.column(1).to_numpy()
    keys, owner = np.unique(batch.column(0).to_numpy(), return_inverse=True)
    totals = np.bincount(owner, weights)
    members, indices, stored = block.entries(slice(0, len(block)))
    slots, slot = np.unique(owner[members] * block.width + indices, return_inverse=True)
    rows, columns = np.divmod(slots, block.width)
    values = np.bincount(slot, stored * weights[members], len(slots)) / totals[rows]
    rows, columns, values = (part[values != 0] for part in (rows, columns, values))
    vectors = _to_vector_structs(
        block.width, np.searchsorted(rows, np.arange(len(keys) + 1)), columns, values
    )
    return pa.record_batch([keys, totals, vectors], names=batch.schema.names)


def mean_unit_vectors(
    pairs: pa.Table, blocks: Iterable[pa.Table], width: int
) -> pa.Table:
    """Each `query_id` of `pairs` with the mean unit `vector` of its `item_id`s, unless that is zero.

    The items (`item_id`, `vector`) pass by a block at a time. An id that is in no block does not count.
    """
    pairs = pairs.drop_null().sort_by("item_id")
    wanted = pairs["item_id"].to_numpy()
    keys, owners = np.unique_inverse(pairs["query_id"].to_numpy())
    sums = np.zeros((len(keys), width))
    counts = np.zeros(len(keys))
    for items in blocks:
        first, beyond = (
            np.searchsorted(wanted, items["item_id"].to_numpy(), side)
            for side in ("left", "right")
        )
        (used,) = np.nonzero(beyond > first)
        if len(used):
            rows = np.repeat(np.arange(len(used)), (beyond - first)[used])
            theirs = owners[first[used][rows] + _index_within_row(rows)]
            VectorBlock(items["vector"].take(used)).add_units(rows, sums, theirs)
            counts += np.bincount(theirs, minlength=len(keys))
    sums /= _safe_divisor(counts)[:, None]
    filled = sums != 0
    lengths = filled.sum(axis=1)
    columns = np.broadcast_to(np.arange(width, dtype=np.int32), sums.shape)
    vectors = _to_vector_structs(
        width,
        np.append(0, np.cumsum(lengths[lengths > 0])),
        columns[filled],
        sums[filled],
    )
    return pa.table({"query_id": keys[lengths > 0], "vector": vectors})


def _to_vector_structs(
    width: int, offsets: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    offsets = offsets.astype(np.int32)
    parts = {
        "size": np.full(len(offsets) - 1, width, np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, columns.astype(np.int32, copy=False)
        ),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.StructArray.from_arrays(list(parts.values()), list(parts))


class Shortlist:
    """The best `k` vectors of `right`, which have `ids`, for each vector of `left`.

    It is offered *screened* scores: fast single-precision products of unit vectors of `left` with those of `right`
    divided by the `longest`. It keeps every pair that could be among the best, and scores only those exactly.
    """

    def __init__(
        self,
        left: VectorBlock,
        right: VectorBlock,
        ids: np.ndarray,
        k: int,
        positive_only: bool,
        decimals: int,
    ):
        self.left, self.right, self.ids = left, right, ids
        self.k = k
        self.positive_only = positive_only
        self.levels_per_unit = 10**decimals
        self.longest = _safe_divisor(right.norms.max(initial=0))
        # Screened scores lie in [-1, 1]. Without negative entries nothing cancels, so a screened 0 is a true 0.
        unsigned = left.values.min(initial=0) >= 0 and right.values.min(initial=0) >= 0
        self._lowest = np.finfo(np.float32).tiny if positive_only and unsigned else -2.0
        one_level = 1 / (
            self.levels_per_unit * _safe_divisor(left.norms) * self.longest
        )
        self._doubt = (right.width + 8) * np.finfo(np.float32).eps + one_level
        self._leaders = np.full(
            (len(left), min(k, len(right) + 1)), -np.inf, np.float32
        )
        self.bar = np.full(len(left), self._lowest, np.float32)
        self._pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
        self._length = 0

    def require(self, rounded: np.ndarray) -> None:
        """Pass over the pairs that cannot reach their row's `rounded` score, which other blocks have supplied."""
        screened = rounded / (_safe_divisor(self.left.norms) * self.longest)
        self.bar = np.clip(screened - self._doubt, self.bar, 2.0).astype(np.float32)

    def offer(self, rows: np.ndarray, first_column: int, screened: np.ndarray) -> None:
        """Take the screened scores of some `rows` of `left` with consecutive vectors of `right`."""
        k = self._leaders.shape[1]
        passing = screened >= self.bar[rows, None]
        # Once the bars have risen, few scores pass, and only those need ranking.
        many = np.count_nonzero(passing) > 4 * k * len(rows)
        if many:
            self._raise_bars(rows, screened)
            passing = screened >= self.bar[rows, None]
        places, columns = _nonzero_indices(passing)
        (self._keep if many else self.offer_pairs)(
            rows[places], first_column + columns, screened[places, columns]
        )

    def offer_pairs(
        self, rows: np.ndarray, columns: np.ndarray, screened: np.ndarray
    ) -> None:
        """Take the screened scores of single pairs, in ascending order of their `rows`."""
        passing = screened >= self.bar[rows]
        if not passing.any():
            return
        rows = rows[passing]
        columns = columns[passing]
        screened = screened[passing]
        turns = _index_within_row(rows - rows[0])
        packed = np.full(
            (np.count_nonzero(turns == 0), turns.max() + 1), -np.inf, np.float32
        )
        packed[np.cumsum(turns == 0) - 1, turns] = screened
        self._raise_bars(rows[turns == 0], packed)
        self._keep(rows, columns, screened)

    def best(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """The columns of both sides for each best pair, with its `score` and `rounded`. Ties go to the lower id."""
        rows, columns, _, scores, levels = self._decide()
        return pa.table(
            [
                *queries.take(rows).columns,
                *items.take(columns).columns,
                scores,
                levels / self.levels_per_unit,
            ],
            names=[*queries.column_names, *items.column_names, "score", "rounded"],
        )

    def _keep(
        self, rows: np.ndarray, columns: np.ndarray, screened: np.ndarray
    ) -> None:
        self._pairs.append((rows, columns, screened))
        self._length += len(rows)
        if self._length > LONGEST_SHORTLIST:
            self._pairs, self._length = [self._decide()[:3]], 0

    def _raise_bars(self, rows: np.ndarray, screened: np.ndarray) -> None:
        k = self._leaders.shape[1]
        self._leaders[rows] = np.partition(
            np.hstack([self._leaders[rows], screened]), -k, axis=1
        )[:, -k:]
        self.bar[rows] = np.maximum(
            self._leaders[rows, 0] - self._doubt[rows], self.bar[rows]
        )

    def _decide(self) -> tuple[np.ndarray, ...]:
        """Score the pairs exactly and keep each row's best: rows, columns, screened, exact and rounded scores."""
        rows, columns, screened = map(np.concatenate, zip(*self._pairs))
        (still_in,) = np.nonzero(screened >= self.bar[rows])
        still_in = still_in[np.argsort(rows[still_in])]
        rows, columns, screened = rows[still_in], columns[still_in], screened[still_in]

        scores = np.empty(len(rows))
        listed, owners = np.unique_inverse(rows)
        for step in _row_slices(len(listed), self.left.width):
            pairs = _range_slice(owners, step.start, step.stop)
            scores[pairs] = self.right.dot(
                columns[pairs], self.left.take(listed[step]), owners[pairs] - step.start
            )
        levels = _quantise_scores(scores, self.levels_per_unit)
        order = np.lexsort((self.ids[columns], -levels, rows))
        best = order[_index_within_row(rows) < self.k]
        best = best[levels[best] > 0] if self.positive_only else best
        return tuple(part[best] for part in (rows, columns, screened, scores, levels))


class QueryBlock:
    """One block of queries (`query_id`, `vector`, `cells`), which meets any number of blocks of items in turn.

    `barred` has the (`query_id`, `item_id`) pairs that must not match. Those of other queries are ignored. If the
    queries have a `bar`, matches that score less may be left out.
    """

    def __init__(
        self,
        queries: pa.Table,
        barred: pa.Table,
        k: int,
        positive_only: bool,
        decimals: int,
    ):
        self.ids = queries["query_id"]
        self.left = VectorBlock(queries["vector"])
        self.k = k
        self.positive_only = positive_only
        self.decimals = decimals
        held = len(self.left) * self.left.width <= _HELD_CELLS
        self._units = self.left.dense(dtype=np.float32, unit=True) if held else None
        # A visit of a row to a cell is numbered cell * count + row, so sorting groups the visits by cell.
        visited = pc.list_flatten(queries["cells"]).to_numpy().astype(np.int64)
        self._visits = np.sort(
            visited * len(queries) + pc.list_parent_indices(queries["cells"]).to_numpy()
        )
        rows = pc.index_in(barred["query_id"], self.ids)
        self._barred = pa.table({"row": rows, "item_id": barred["item_id"]}).drop_null()
        self._bars = (
            queries["bar"]
            if "bar" in queries.column_names
            else pa.nulls(len(queries), pa.float64())
        )
        # A query has no bar to sift by until it has met some items.
        self._unsifted_steps = np.ones(len(self.left), int)

    def best(self, blocks: Iterable[pa.Table]) -> pa.Table:
        """Each query's `k` best items in the cells it visits, by rounded score and then lower item id.

        There is at least one block of items (`item_id`, `vector`, `cell`), and only one is held at a time.
        """
        numbers = pa.table({"row": np.arange(len(self.left))})
        kept = []
        to_reach = np.fmax(self._bars.fill_null(-np.inf).to_numpy(), -np.inf)
        for items in blocks:
            items, right = _sort_by_cell_and_norm(items)
            ids = items["item_id"].to_numpy()
            shortlist = Shortlist(
                self.left, right, ids, self.k, self.positive_only, self.decimals
            )
            shortlist.require(to_reach)
            self._screen(items, shortlist)
            found = shortlist.best(numbers, items.select(["item_id", "cell"]))
            if kept and not len(found):
                continue
            if kept:
                found = pa.concat_tables([*kept, found]).sort_by(_BEST_FIRST)
            rows = found["row"].to_numpy()
            places = _index_within_row(rows)
            last = places == self.k - 1
            to_reach[rows[last]] = np.maximum(
                to_reach[rows[last]], found["rounded"].to_numpy()[last]
            )
            kept = [found.filter(places < self.k)]
        return kept[0].set_column(0, "query_id", self.ids.take(kept[0]["row"]))

    def _screen(self, items: pa.Table, shortlist: Shortlist) -> None:
        """Let each cell's visitors meet its items, some of the items at a time."""
        count = len(self.left)
        cells = items["cell"].to_numpy().astype(np.int64)
        columns = pc.index_in(self._barred["item_id"], items["item_id"])
        barred = (
            pa.table({"row": self._barred["row"], "column": columns})
            .drop_null()
            .sort_by("column")
        )
        barred_rows, barred_columns = (column.to_numpy() for column in barred.columns)

        for cell, first, size in np.transpose(
            np.unique(cells, return_index=True, return_counts=True)
        )[::-1]:
            visitors = (
                self._visits[
                    _range_slice(self._visits, cell * count, (cell + 1) * count)
                ]
                - cell * count
            )
            for part in _row_slices(
                size if len(visitors) else 0, shortlist.right.width, first
            ):
                # The items only get shorter from here, and no screened score exceeds its item's relative length.
                reach = shortlist.right.norms[part].max() / shortlist.longest
                visitors = visitors[~(shortlist.bar[visitors] > reach)]
                if not len(visitors):
                    break
                in_part = _range_slice(barred_columns, part.start, part.stop)
                self._meet(
                    visitors,
                    part,
                    (barred_rows[in_part], barred_columns[in_part] - part.start),
                    shortlist,
                )

    def _meet(
        self,
        visitors: np.ndarray,
        part: slice,
        barred: IndexPairs,
        shortlist: Shortlist,
    ) -> None:
        """Offer the rough scores of `visitors` with a `part` of the items, except for the `barred` pairs."""
        right = shortlist.right
        scaled = right.dense(part, np.float32, unit=True)
        scaled *= (right.norms[part] / shortlist.longest).astype(np.float32)[:, None]
        used = _nonzero_columns(scaled)
        scaled = scaled[:, used]
        if (
            scaled.shape[1] == right.width > _SHORT_VECTOR
            and np.isfinite(right.norms).all()
        ):
            visitors = self._sift(visitors, part, scaled, barred, shortlist)
        for step in _row_slices(len(visitors), right.width):
            rows = visitors[step]
            screened = self._unit_rows(rows)[:, used] @ scaled.T
            screened[_reindex_pairs(barred, rows)] = -np.inf
            shortlist.offer(rows, part.start, screened)

    def _sift(
        self,
        visitors: np.ndarray,
        part: slice,
        scaled: np.ndarray,
        barred: IndexPairs,
        shortlist: Shortlist,
    ) -> np.ndarray:
        """Offer just the pairs that their outlines leave in doubt. Returns the visitors for which that does not pay."""
        self._unsifted_steps[visitors] -= 1
        sifted = visitors[
            (self._unsifted_steps[visitors] < 0)
            & np.isfinite(self.left.norms[visitors])
        ]
        if len(sifted) < _FEWEST_SIFTED_ROWS:
            return visitors
        items = build_norm_sketches(
            shortlist.right.squares(part, self._groups, shortlist.longest),
            same_scale=True,
        )
        for step in _row_slices(len(sifted), self.left.width):
            rows = sifted[step]
            in_doubt = candidate_mask(
                NormSketches(*(field[rows] for field in self._outlines)),
                items,
                shortlist.bar[rows],
            )
            in_doubt[_reindex_pairs(barred, rows)] = False
            crowded = np.bitwise_count(np.packbits(in_doubt, axis=1)).sum(
                axis=1
            ) > _MOST_SIFTED_SHARE * len(scaled)
            in_doubt[crowded], self._unsifted_steps[rows[crowded]] = (
                False,
                _UNSIFTED_STEPS,
            )
            places, columns = _nonzero_indices(in_doubt)
            units, own = (
                (self._unit_rows(rows), places)
                if self._units is None
                else (self._units, rows[places])
            )
            shortlist.offer_pairs(
                rows[places],
                part.start + columns,
                _pair_dot_products(units, own, scaled, columns),
            )
        return np.setdiff1d(
            visitors, sifted[self._unsifted_steps[sifted] < 0], assume_unique=True
        )

    def _unit_rows(self, rows: np.ndarray) -> np.ndarray:
        if self._units is None:
            return self.left.take(rows, np.float32, unit=True)
        return (
            self._units[rows[0] : rows[-1] + 1]
            if rows[-1] - rows[0] < len(rows)
            else self._units[rows]
        )

    @cached_property
    def _groups(self) -> np.ndarray:
        weights = np.zeros(self.left.width)
        for rows, columns, values in map(
            self.left.entries, _entry_slices(self.left.lengths)
        ):
            weights += np.bincount(
                columns,
                np.nan_to_num(abs(values) / _safe_divisor(self.left.norms[rows])),
                len(weights),
            )
        return group_columns(weights)

    @cached_property
    def _outlines(self) -> NormSketches:
        parts = (
            build_norm_sketches(self.left.squares(step, self._groups))
            for step in _row_slices(len(self.left), self.left.width)
        )
        return NormSketches(*map(np.concatenate, zip(*parts)))


class Tile:
    """One block of queries (`query_id`, `vector`, `cells`) and one block of items (`item_id`, `vector`, `cell`).

    `others` holds the items and, without a vector, the (`query_id`, `item_id`) pairs that must not match.
    """

    def __init__(
        self,
        queries: pa.Table,
        others: pa.Table,
        k: int,
        positive_only: bool,
        decimals: int,
    ):
        self.items = others.filter(pc.is_null(others["query_id"]))
        self.queries = QueryBlock(
            queries,
            others.filter(pc.is_valid(others["query_id"])),
            k,
            positive_only,
            decimals,
        )

    def best(self) -> pa.Table:
        """Each query's `k` best items in the cells it visits, by rounded score and then lower item id."""
        return self.queries.best([self.items])


def nearest_centres(
    vectors: pa.Array, blocks: Iterable[pa.Table], count: int, decimals: int
) -> pa.ListArray:
    """The ids of each vector's `count` best centres (`item_id`, `vector`), by rounded score and then lower id.

    Centres are dense and many of them are wanted, so one double-precision matrix product beats scoring them singly.
    """
    left = VectorBlock(vectors)
    levels = np.empty((len(left), 0))
    ids = np.empty((len(left), 0), np.int32)
    for centres in blocks:
        right = VectorBlock(centres["vector"])
        for part in _row_slices(len(right), right.width):
            matrix = right.dense(part)
            names = centres["item_id"].to_numpy()[part]
            kept = []
            for step in _row_slices(
                len(left), max(left.width, _RANKING_ARRAYS * len(matrix))
            ):
                fresh = _quantise_scores(left.dense(step) @ matrix.T, 10**decimals)
                both = np.hstack([levels[step], fresh]), np.hstack(
                    [ids[step], np.broadcast_to(names, fresh.shape)]
                )
                kept.append(_top_k_per_row(*both, count))
            levels, ids = map(np.concatenate, zip(*kept))
    return pa.ListArray.from_arrays(
        np.arange(len(left) + 1, dtype=np.int32) * ids.shape[1], ids.ravel()
    )


def _top_k_per_row(
    levels: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's `count` highest levels and their ids, best first. Ties go to the lower id."""
    count = min(count, levels.shape[1])
    rows, columns = _nonzero_indices(
        ~(levels < np.partition(levels, -count, axis=1)[:, [-count]])
    )
    levels = levels[rows, columns]
    ids = ids[rows, columns]
    best = np.lexsort((ids, -levels, rows))[_index_within_row(rows) < count].reshape(
        -1, count
    )
    return levels[best], ids[best]


def bidirectional_top_k(members: pa.Table, k: int, decimals: int) -> pa.Table:
    """Each unit vector's `k` best positive matches in the other block of a tile, from one product per pair.

    `members` has `query_id`, `item_ids`, `vector` and `side`: -1 or 1, or 0 if a block is paired with itself.
    """
    first, second = (
        members.filter(compare(members["side"], 0))
        for compare in (pc.less_equal, pc.greater_equal)
    )
    alone = len(first) + len(second) > len(members)
    left = VectorBlock(first["vector"])
    right = left if alone else VectorBlock(second["vector"])

    def shortlist(
        queries: VectorBlock, items: VectorBlock, table: pa.Table
    ) -> Shortlist:
        return Shortlist(
            queries,
            items,
            pc.list_element(table["item_ids"], 0).to_numpy(),
            k,
            True,
            decimals,
        )

    there = shortlist(left, right, second)
    back = there if alone else shortlist(right, left, first)
    columns = right.dense(dtype=np.float32)
    for step in _row_slices(len(left), left.width):
        some = left.dense(step, np.float32)
        start = step.start if alone else 0
        for part in _row_slices(len(right) - start, left.width, start):
            screened = some @ columns[part].T
            there.offer(np.arange(step.start, step.stop), part.start, screened)
            if not alone or part != step:
                back.offer(np.arange(part.start, part.stop), step.start, screened.T)
    ways = (
        [(there, first, second)]
        if alone
        else [(there, first, second), (back, second, first)]
    )
    return pa.concat_tables(
        way.best(own.select(["query_id"]), other.select(["item_ids"]))
        for way, own, other in ways
    )


def _sort_by_cell_and_norm(items: pa.Table) -> tuple[pa.Table, VectorBlock]:
    """Items and their vectors by descending cell and length. Those of equal length, such as unit vectors, stay put."""
    vectors = VectorBlock(items["vector"])
    order = np.lexsort((-vectors.norms.astype(np.float32), -items["cell"].to_numpy()))
    if (np.diff(order) > 0).all():
        return items, vectors
    items = items.take(order)
    return items, VectorBlock(items["vector"])


def _row_slices(rows: int, width: int, first: int = 0) -> list[slice]:
    size = min(
        _STEP_ROWS,
        _SHORT_STEP_ROWS if width <= _SHORT_VECTOR else max(1, _STEP_CELLS // width),
    )
    return [
        slice(first + start, first + min(start + size, rows))
        for start in range(0, rows, size)
    ]


def _entry_slices(lengths: np.ndarray) -> list[slice]:
    firsts = np.flatnonzero(np.diff(np.cumsum(lengths) // _STEP_ENTRIES, prepend=-1))
    return [slice(*ends) for ends in pairwise([*firsts.tolist(), len(lengths)])]


def _nonzero_columns(matrix: np.ndarray) -> np.ndarray | slice:
    """The columns that are not all zero, if leaving out the others is worth a copy."""
    (used,) = np.nonzero(matrix.any(axis=0))
    return used if 2 * len(used) < matrix.shape[1] else slice(None)


def _reindex_pairs(pairs: IndexPairs, rows: np.ndarray) -> IndexPairs:
    """Where `pairs` lie in a matrix that has only the given ascending `rows`."""
    places = np.searchsorted(rows, pairs[0]).clip(max=len(rows) - 1)
    met = rows[places] == pairs[0]
    return places[met], pairs[1][met]


def _pair_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Some cells of `left @ right.T`."""
    products = np.empty(len(rows), left.dtype)
    size = max(1, _CACHED_CELLS // left.shape[1])
    for start in range(0, len(rows), size):
        some = slice(start, start + size)
        np.vecdot(
            left.take(rows[some], axis=0),
            right.take(columns[some], axis=0),
            out=products[some],
        )
    return products


def _nonzero_indices(mask: np.ndarray) -> IndexPairs:
    """`np.nonzero` of a matrix, found in the order of its memory, which is many times faster."""
    if mask.flags.c_contiguous:
        return np.divmod(np.flatnonzero(mask), mask.shape[1])
    columns, rows = np.divmod(np.flatnonzero(mask.T), mask.shape[0])
    by_row = np.argsort(rows, kind="stable")
    return rows[by_row], columns[by_row]


def _quantise_scores(scores: np.ndarray, per_unit: int) -> np.ndarray:
    return np.trunc(scores * per_unit + np.copysign(0.5, scores))


def _index_within_row(rows: np.ndarray) -> np.ndarray:
    """For ascending row numbers, how many equal ones stand before each."""
    counts = np.bincount(rows)
    return np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


def _range_slice(ascending: np.ndarray, low: int, beyond: int) -> slice:
    return slice(*np.searchsorted(ascending, [low, beyond]))


def _safe_divisor(divisor: np.ndarray) -> np.ndarray:
    return np.where(divisor > 0, divisor, 1.0)
