"""Window functions that stay parallel on skewed data.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module splits each hot key
into slices (contiguous ranges of the sort order) and evaluates the window per slice. One summary
row per slice then carries state across slice boundaries, such as row offsets or lag/lead values.
There are only a few slices per task, so the summaries can be broadcast at any data size.
Other keys are not split, and without hot keys the plan is a plain window::

    with_window_columns(
        entries, ["user_id"], ["entry_at", "entry_id"], balance=running_sum("amount")
    )
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from rollbook.functions.columns import ColumnOrName, as_column
from rollbook.operators.skew import sample_slices
from rollbook.sources.scratch import materialize

# Minimum slice count for a table without keys, which is treated as one hot group at any size.
_SLICES_WITHOUT_KEYS = 8

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed for per-slice evaluation.

    Attributes:
        within: Evaluates the function over the rows of one slice.
        summary: Aggregates a slice, given each row's sort key.
        across: Computes the other slices' contribution as a window function over the summaries.
        combine: Merges the results of ``within`` and ``across``; the latter may be null.
        finish: Converts the merged value to the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda value: value


def _null_safe_add(own: Column, others: Column) -> Column:
    return coalesce(own + others, own, others)


def _cumulative_aggregate(
    agg_fn, combine_fn, value: ColumnOrName, frame: tuple[int, int]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: agg_fn(value).over(window.rowsBetween(*frame)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine_fn,
    )


def _group_aggregate(agg_fn, value: ColumnOrName) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: agg_fn(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda own, group_value: coalesce(group_value, own),
    )


def _offset_function(
    offset_fn, boundary_fn, value: ColumnOrName
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in the slice.
    wrapped = struct(as_column(value).alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=coalesce,
        finish=lambda result: result["value"],
    )


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row."""
    return _cumulative_aggregate(F.sum, _null_safe_add, value, _CUMULATIVE_FRAME)


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def max_before(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum over all preceding rows."""
    return _cumulative_aggregate(F.max, greatest, value, _PRECEDING_FRAME)


def group_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum over the whole group."""
    return _group_aggregate(F.max, value)


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum over the whole group."""
    return _group_aggregate(F.sum, value)


def lag_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the previous row's value, or null for the first row."""
    return _offset_function(lag, max_by, value)


def lead_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the next row's value, or null for the last row."""
    return _offset_function(lead, min_by, value)


def last_non_null(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the last non-null value up to and including the current row (forward fill)."""
    value = as_column(value)
    forward_fill = _cumulative_aggregate(
        lambda column: last(column, ignorenulls=True),
        coalesce,
        value,
        _CUMULATIVE_FRAME,
    )
    return replace(
        forward_fill,
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    )


def next_non_null(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the first non-null value after the current row."""
    value = as_column(value)

    def lead_ignoring_nulls(column: Column) -> Column:
        # ``first`` over an unbounded following frame would take quadratic time.
        return call_function("lead", column, lit(1), lit(None), lit(True))

    return SlicedWindowFunction(
        within=lambda window: lead_ignoring_nulls(value).over(window),
        summary=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: lead_ignoring_nulls(summary).over(window),
        combine=coalesce,
    )


def _to_struct(columns: Sequence[ColumnOrName]) -> Column:
    fields = [
        as_column(column).alias(f"_{index}") for index, column in enumerate(columns)
    ]
    return struct(*fields or [lit(0).alias("_0")])


@dataclass(frozen=True)
class OrderedGroups:
    """A table grouped by key in ascending order, so several window steps can share one shuffle.

    Start from ``rows`` and pass the result of one ``annotate`` to the next; rows may be filtered
    in between. Nulls sort first and null keys compare equal.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    _cuts: _SliceBoundaries | None = None

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Detect the table's hot keys and split them into slices.

        ``order_by`` should be unique within a group, since tied rows always share a slice.
        The table is scanned more than once, so materialize it first if it is expensive to compute.
        """
        sort_key = _to_struct([*keys, *order_by])
        boundaries = _find_slice_boundaries(
            table, _to_struct(keys), sort_key, 1 if keys else _SLICES_WITHOUT_KEYS
        )
        return cls(
            boundaries.with_slice(table, sort_key) if boundaries else table,
            keys,
            order_by,
            boundaries,
        )

    def apart(self) -> list[OrderedGroups]:
        """Split into non-skewed keys and hot keys (if any) for separate processing."""
        if not self._cuts:
            return [self]
        non_skewed_df = self.rows.filter(~self._cuts.is_hot).drop(_SLICE)
        skewed_df = self.rows.filter(self._cuts.is_hot)
        return [
            replace(self, rows=non_skewed_df, _cuts=None),
            replace(self, rows=skewed_df),
        ]

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if there are hot keys, to avoid recomputing all earlier steps."""
        return materialize(rows) if self._cuts else rows

    def annotate(
        self, rows: DataFrame, **window_fns: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column for each named window function."""
        partition_cols = [*self.keys, _SLICE] if self._cuts else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        local_cols = {name: fn.within(window) for name, fn in window_fns.items()}
        if not self._cuts:
            return rows.withColumns(
                {name: window_fns[name].finish(local_cols[name]) for name in window_fns}
            )
        cross_slice_df = broadcast(self._carried_values(rows, window_fns))
        merged_cols = {
            name: fn.finish(fn.combine(col(name), col("_carried")[name]))
            for name, fn in window_fns.items()
        }
        hot_key = when(col(_SLICE).isNotNull(), _to_struct(self.keys))
        return (
            rows.withColumns({**local_cols, "_group": hot_key})
            .join(cross_slice_df, ["_group", _SLICE], "left")
            .withColumns(merged_cols)
            .drop("_group", "_carried")
        )

    def _carried_values(
        self, rows: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row per slice with the contribution from the other slices of its key."""
        sort_key = _to_struct(self.order)
        summaries_df = (
            rows.filter(self._cuts.is_hot)
            .groupBy(_to_struct(self.keys).alias("_group"), _SLICE)
            .agg(*[fn.summary(sort_key).alias(name) for name, fn in window_fns.items()])
        )
        window = Window.partitionBy("_group").orderBy(_SLICE)
        cross_slice_cols = [
            fn.across(col(name), window).alias(name) for name, fn in window_fns.items()
        ]
        return materialize(
            summaries_df.select(
                "_group", _SLICE, struct(*cross_slice_cols).alias("_carried")
            )
        )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Split points for hot keys: key and sort values in ascending order, each as a JSON object."""

    places: Sequence[str]
    place_type: DataType
    is_hot: Column

    def with_slice(self, table: DataFrame, sort_key: Column) -> DataFrame:
        """Add a slice index: the number of boundaries at or before a hot-key row, else null."""
        df = table.withColumns(
            {_SLICE: when(self.is_hot, 0), "_sought": when(self.is_hot, sort_key)}
        )
        # Binary search with one projection per step, which keeps it within codegen. Filter on
        # ``is_hot``, never on the slice index: predicate pushdown would inline every step.
        for level in reversed(range(len(self.places).bit_length())):
            step = 2**level
            midpoints = ",".join(self.places[step - 1 :: 2 * step])
            midpoint_array = from_json(
                lit(f"[{midpoints}]"), ArrayType(self.place_type)
            )
            in_upper_half = get(midpoint_array, shiftright(_SLICE, level + 1)) <= col(
                "_sought"
            )
            df = df.withColumn(
                _SLICE, col(_SLICE) + when(in_upper_half, step).otherwise(0)
            )
        return df.drop("_sought")


def _find_slice_boundaries(
    table: DataFrame, group_key: Column, sort_key: Column, min_slices: int
) -> _SliceBoundaries | None:
    """Pick evenly spaced boundaries from each key's sample; keys with few rows produce none."""
    group_hash = xxhash64(group_key)
    sort_keys_df = table.select(group_hash.alias("group_hash"), sort_key.alias("place"))
    sample = sample_slices(sort_keys_df, min_slices)
    if sample is None:
        return None
    sorted_keys = sort_array(collect_list("place"))
    group_boundaries = F.filter(
        sorted_keys, lambda _, index: (index > 0) & (index % sample.rows_per_slice == 0)
    )
    all_boundaries = sort_array(flatten(collect_list("places")))
    hot_hashes, json_boundaries = (
        sample.rows.groupBy("group_hash")
        .agg(group_boundaries.alias("places"))
        .filter(size("places") > 0)
        .agg(
            collect_list("group_hash"),
            transform(all_boundaries, lambda boundary: to_json(boundary)),
        )
        .first()
    )
    if not hot_hashes:
        return None
    return _SliceBoundaries(
        json_boundaries,
        sort_keys_df.schema["place"].dataType,
        group_hash.isin(hot_hashes),
    )


def with_window_columns(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add window function columns, partitioned by ``keys`` and sorted by ``order_by`` ascending."""
    groups = OrderedGroups.of(table, keys, order_by)
    return groups.annotate(groups.rows, **window_fns).drop(_SLICE)


def number_rows(
    table: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from ``after + 1``, avoiding a single-partition window."""
    numbered_df = with_window_columns(table, [], order_by, **{output_col: row_number()})
    return numbered_df.withColumn(output_col, col(output_col) + after)
