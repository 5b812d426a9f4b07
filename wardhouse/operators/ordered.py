"""Skew-resistant lag, lead and running aggregates that spread hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which stalls the job when one
patient or record holds a large share of the table. Here the rows are first range-partitioned into
slices by the key and order columns. The bounds come from a sample, so slices are similar in size
regardless of the key and time distribution. Windows then run within each slice, and a small window
over one or two summary rows per slice propagates values across slice boundaries.

``transform`` counts rows per key first and slices only the hot keys. All other keys need a single
shuffle, however many steps follow.

Each operator is a single chain of transformations. The sampled bounds differ between evaluations,
so slice IDs must never be matched between two branches of a plan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardhouse.operators.skew import apply_with_skew_split, estimate_window_partitions
from wardhouse.scratch import materialize

_SLICE_COL = "_slice"
_IS_SUMMARY_COL = "_envoy"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows strictly before each row, or strictly after it."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    after: bool


def running_sum(value: Column | str, after: bool = False) -> RunningAggregate:
    """Define a running sum of ``value``, which is 0 if the frame has no non-null values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), after
    )


def running_min(value: Column | str, after: bool = False) -> RunningAggregate:
    """Define a running minimum of ``value``, which is null if the frame has no non-null values."""
    return RunningAggregate(value, F.min, F.least, after)


def running_max(value: Column | str, after: bool = False) -> RunningAggregate:
    """Define a running maximum of ``value``, which is null if the frame has no non-null values."""
    return RunningAggregate(value, F.max, F.greatest, after)


@dataclass(frozen=True)
class KeyOrder:
    """Window operations partitioned by ``keys`` and sorted ascending by ``order``.

    Plain windows are used if ``sliced`` is false. ``tasks`` is the number of shuffle partitions,
    which the session chooses by default.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = True
    tasks: int | None = None

    def with_previous(self, rows: DataFrame, **values: Column | str) -> DataFrame:
        """Add each of ``values`` from the key's previous row (lag). The order must have no ties."""
        return self._with_neighbour(rows, values, F.lag)

    def with_next(self, rows: DataFrame, **values: Column | str) -> DataFrame:
        """Add each of ``values`` from the key's next row (lead). The order must have no ties."""
        return self._with_neighbour(rows, values, F.lead)

    def with_running(self, rows: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add running aggregates per key. Tied rows are processed in arbitrary order."""
        local_cols, carry_cols, final_cols = {}, {}, {}
        for name, agg in aggs.items():
            frame = _window_frame(self._in_slice, self.order, agg.after)
            local_cols[name] = agg.aggregate(agg.value).over(frame)
        if not self.sliced:
            null_carry = F.lit(None)
            return rows.withColumns(
                {n: aggs[n].combine(local_cols[n], null_carry) for n in aggs}
            )
        for name, agg in aggs.items():
            carry_col, frame = f"_carry_{name}", _window_frame(
                self._among_envoys, [_SLICE_COL], agg.after
            )
            local_cols[carry_col] = agg.aggregate(agg.value).over(self._in_slice)
            carry_cols[carry_col] = F.when(
                F.col(_IS_SUMMARY_COL), agg.aggregate(carry_col).over(frame)
            )
            final_cols[name] = agg.combine(F.col(name), F.col(carry_col))
        local_cols[_IS_SUMMARY_COL] = (
            F.row_number().over(self._in_slice.orderBy(*self.order)) == 1
        )
        within_slice_df = self._slices(rows).withColumns(local_cols)
        cross_slice_df = self._dealt(
            within_slice_df, _slice_unless_summary()
        ).withColumns(carry_cols)
        return (
            self._dealt(cross_slice_df, _SLICE_COL)
            .withColumns(
                {
                    carry_col: F.max(carry_col).over(self._in_slice)
                    for carry_col in carry_cols
                }
            )
            .withColumns(final_cols)
            .select(*rows.columns, *aggs)
        )

    def transform(
        self,
        rows: DataFrame,
        transform_fn: Callable[[DataFrame, "KeyOrder"], DataFrame],
    ) -> DataFrame:
        """Run ``transform_fn`` via ``apply_with_skew_split``, slicing this order for hot keys."""
        return apply_with_skew_split(
            rows,
            self.keys,
            lambda df, is_hot_key: transform_fn(df, replace(self, sliced=is_hot_key)),
            self.tasks,
        )

    def transform_derived(
        self,
        rows: DataFrame,
        transform_fn: Callable[[DataFrame, "KeyOrder"], DataFrame],
    ) -> DataFrame:
        """Like ``transform``, but materialize ``rows`` first so counting does not recompute them.

        The partition count scales with the row count to keep memory per task bounded.
        """
        materialized_df = materialize(rows, "ordered")
        return replace(
            self, tasks=self.tasks or estimate_window_partitions(materialized_df)
        ).transform(materialized_df, transform_fn)

    def _with_neighbour(
        self,
        rows: DataFrame,
        values: Mapping[str, Column | str],
        shift_fn: Callable[[Column | str], Column],
    ) -> DataFrame:
        slice_window = self._in_slice.orderBy(*self.order)
        if not self.sliced:
            return rows.withColumns(
                {n: shift_fn(value).over(slice_window) for n, value in values.items()}
            )
        is_boundary = (
            F.lag(_SLICE_COL).over(slice_window).isNull()
            | F.lead(_SLICE_COL).over(slice_window).isNull()
        )
        # The struct is never null, which distinguishes a null value from a missing adjacent row.
        payload = F.named_struct(
            *(arg for n, value in values.items() for arg in (F.lit(n), value))
        )
        cross_slice_value = shift_fn(payload).over(
            self._among_envoys.orderBy(*self.order)
        )
        local_cols = {
            "_neighbour": shift_fn(payload).over(slice_window),
            _IS_SUMMARY_COL: is_boundary,
        }
        return (
            self._dealt(
                self._slices(rows).withColumns(local_cols), _slice_unless_summary()
            )
            .withColumn("_neighbour", F.coalesce("_neighbour", cross_slice_value))
            .select(*rows.columns, "_neighbour.*")
        )

    def _slices(self, rows: DataFrame) -> DataFrame:
        partition_args = [self.tasks] if self.tasks else []
        partitioned_df = rows.repartitionByRange(
            *partition_args, *self.keys, *self.order
        )
        return self._dealt(
            partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id()), _SLICE_COL
        )

    def _dealt(self, rows: DataFrame, partition_col: Column | str) -> DataFrame:
        """Repartition if ``tasks`` is set, replacing the shuffle the next window would trigger."""
        return (
            rows.repartition(self.tasks, *self.keys, partition_col)
            if self.tasks
            else rows
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *([_SLICE_COL] if self.sliced else []))

    @property
    def _among_envoys(self) -> WindowSpec:
        """The window that groups a key's summary rows; all other rows stay in their own slice."""
        return Window.partitionBy(*self.keys, _slice_unless_summary())


def _slice_unless_summary() -> Column:
    return F.when(~F.col(_IS_SUMMARY_COL), F.col(_SLICE_COL))


def _window_frame(
    window: WindowSpec, order_cols: Sequence[str], after: bool
) -> WindowSpec:
    # Spark recomputes a frame that ends at "unbounded following" for every row, so reverse the
    # sort order and use an "unbounded preceding" frame instead.
    direction = F.desc if after else F.asc
    return window.orderBy(*map(direction, order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
