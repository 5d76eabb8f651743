"""Skew-tolerant running window functions over each key's rows.

A standard window sends all rows of a key to one task. Here a hot key is split into consecutive *slices* at sampled
boundaries, each slice is its own window partition, and a small broadcast table supplies the carry-over from earlier
slices. Without hot keys this is a standard window, and the rows are shuffled once either way.

`skew_hint` is either a cheaper table to sample, with the same key and order columns, or its hot keys. It never affects
the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from broadsheet.operators.skew import HotKeys, find_hot_keys
from broadsheet.sources.scratch import materialize

# Boundaries are sampled at random, so slices are uneven; oversampling keeps the largest slice small.
_BOUNDARIES_PER_PARTITION = 4
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    skew_hint: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Replace each of `columns` with its cumulative sum per key, including the current row. Nulls count as 0."""
    filled = df.fillna(0, subset=list(columns))
    sliced, window = _build_sliced_window(
        filled,
        partition_by,
        order_by,
        skew_hint,
        {name: F.sum(name) for name in columns},
        F.sum,
        F.asc,
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        name: F.sum(name).over(cumulative_window)
        + F.coalesce(f"_carried_{name}", F.lit(0))
        for name in columns
    }
    return sliced.withColumns(totals).select(*df.columns)


def with_previous_value(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    skew_hint: DataFrame | HotKeys | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Add `output_col` with the previous non-null `value_col` for the same key, or the next one if `backwards`."""

    def last_non_null(column: str) -> Column:
        return F.last(column, ignorenulls=True)

    last_in_slice = (F.min_by if backwards else F.max_by)(
        value_col, F.when(F.isnotnull(value_col), F.struct(*order_by))
    )
    sliced, window = _build_sliced_window(
        df,
        partition_by,
        order_by,
        skew_hint,
        {value_col: last_in_slice},
        last_non_null,
        F.desc if backwards else F.asc,
    )
    previous = last_non_null(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return sliced.select(
        *df.columns, F.coalesce(previous, f"_carried_{value_col}").alias(output_col)
    )


def _build_sliced_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    skew_hint: DataFrame | HotKeys | None,
    aggregates: dict[str, Column],
    combine: Callable[[str], Column],
    direction: Callable[[str], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with `_carried_<name>` (each aggregate combined over earlier slices) and the per-slice window."""
    hot_keys = find_hot_keys(df, partition_by, skew_hint)
    ordered_window = Window.orderBy(*map(direction, order_by))
    if not hot_keys.parts:
        return df.withColumns(
            {f"_carried_{name}": F.lit(None) for name in aggregates}
        ), ordered_window.partitionBy(*partition_by)

    sort_key = F.struct(F.xxhash64(*partition_by).alias("_hash"), *order_by)
    slice_id = _slice_number(
        hot_keys.hot_rows(),
        sort_key,
        _BOUNDARIES_PER_PARTITION * sum(hot_keys.parts.values()),
    )
    with_slice_id = materialize(
        df.withColumn("_slice", F.when(hot_keys.includes_row(), slice_id)), "sliced"
    )
    sliced = with_slice_id.withColumn("_key", F.struct(*partition_by))
    per_slice = (
        sliced.filter(F.isnotnull("_slice"))
        .groupBy("_key", "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = [
        combine(name).over(preceding_slices).alias(f"_carried_{name}")
        for name in aggregates
    ]
    # Small enough to broadcast: one row per slice, a fixed multiple of the number of shuffle partitions.
    carry_df = F.broadcast(per_slice.select("_key", "_slice", *carry_cols))
    return sliced.join(
        carry_df, ["_slice", "_key"], "left"
    ), ordered_window.partitionBy(*partition_by, "_slice")


def _slice_number(hot_rows: DataFrame, sort_key: Column, num_boundaries: int) -> Column:
    """Sample `num_boundaries` rows as boundaries, and use binary search to count those at or before `sort_key`."""
    sampled = (
        hot_rows.select(sort_key.alias("cut"))
        .orderBy(F.xxhash64("cut"))
        .limit(num_boundaries)
    )
    boundaries_df = sampled.agg(F.collect_list("cut").alias("cuts"))
    (boundaries_json,) = boundaries_df.select(
        F.to_json("cuts", _TIMESTAMP_FORMAT_OPTIONS)
    ).first()
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json),
            boundaries_df.schema["cuts"].dataType,
            _TIMESTAMP_FORMAT_OPTIONS,
        )
    )
    strides = F.lit(
        [2**power for power in reversed(range(num_boundaries.bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
