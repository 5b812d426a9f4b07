"""Temporal joins that union and sort both sides instead of comparing every pair of rows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.times import to_microseconds
from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import (
    KeyOrder,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
)
from wardhouse.operators.rows import filter_not_null, alias_columns, union_by_name

# Added to epoch microseconds so that timestamps before 1970 are positive too.
_ORIGIN = 1 << 62
# Row roles in a time bucket: probe, current-bucket reading and previous-bucket reading.
# At the same offset, probes sort before readings.
_ASKING, _OWN, _OLDER = range(3)


def join_latest(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """As-of join each probe to its key's latest event at or before the probe time.

    Unmatched probes get nulls. Timestamp ties go to the event with the greatest remaining columns.
    """
    return _as_of_join(
        probes, events, keys, probe_time_col, event_time_col, running_max("_mark")
    )


def join_next(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """As-of join each probe to its key's earliest event strictly after the probe time.

    Unmatched probes get nulls. Timestamp ties go to the event with the smallest remaining columns.
    """
    return _as_of_join(
        probes,
        events,
        keys,
        probe_time_col,
        event_time_col,
        running_min("_mark", after=True),
    )


def with_trailing_totals(
    probes: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add ``trailing_count`` and ``trailing_sum`` of each key's readings in [t - lookback, t)."""
    valid_readings_df = filter_not_null(readings, *keys, time_col, value_col).select(
        *keys, time_col, F.col(value_col).alias("_value")
    )
    combined_df = union_by_name(
        [probes.withColumn("_is_probe", F.lit(True)), valid_readings_df]
    )
    totals_df = KeyOrder(keys, [time_col]).transform_derived(
        combined_df,
        lambda df, key_order: trailing_totals(df, key_order, "_value", lookback),
    )
    return totals_df.filter("_is_probe").select(
        *probes.columns, "trailing_count", "trailing_sum"
    )


def trailing_totals(
    rows: DataFrame, key_order: KeyOrder, value_col: str, lookback: timedelta
) -> DataFrame:
    """Like ``with_trailing_totals``, for time-ordered rows that are both probes and readings.

    Time is divided into buckets of length ``lookback``, so a window covers the end of the previous
    bucket and the start of the current one. Each reading is replicated into its own bucket and the
    next, and two running sums per bucket give the totals. Nothing is subtracted, so a very large
    value outside the window cannot cause precision loss.
    """
    lookback_micros = to_microseconds(lookback)
    time_micros = F.unix_micros(key_order.order[0])
    offset = F.pmod(time_micros, F.lit(lookback_micros))
    role = F.col("_role")
    roles = F.when(F.isnull(value_col), F.lit([_ASKING])).otherwise(
        F.lit([_ASKING, _OWN, _OLDER])
    )
    # The row hash acts as a salt, so a hot timestamp can be split across slices.
    bucketed_df = rows.select(
        "*", *alias_columns(_spread=F.xxhash64("*"), _role=F.explode(roles))
    ).withColumns(
        {
            "_block": time_micros
            - offset
            + F.when(role == _OLDER, lookback_micros).otherwise(0),
            "_offset": offset,
            "_own": F.when(role == _OWN, F.col(value_col)),
            "_older": F.when(role == _OLDER, F.col(value_col)),
        }
    )
    bucket_order = replace(
        key_order,
        keys=[*key_order.keys, "_block"],
        order=["_offset", "_role", "_spread"],
    )
    totals_df = bucket_order.with_running(
        bucketed_df,
        _own_count=running_sum(F.isnotnull("_own").cast("int")),
        _own_sum=running_sum("_own"),
        _older_count=running_sum(F.isnotnull("_older").cast("int"), after=True),
        _older_sum=running_sum("_older", after=True),
    )
    return totals_df.filter(role == _ASKING).select(
        *rows.columns,
        F.expr("_own_count + _older_count AS trailing_count"),
        F.expr("_own_sum + _older_sum AS trailing_sum"),
    )


def join_covering(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
    label_col: str,
) -> DataFrame:
    """Add ``label_col`` to each probe from its key's latest-starting interval containing its time.

    Both bounds are inclusive, ties go to the smallest label, and intervals may nest and overlap.
    The probes must be distinct rows.

    This is a centred interval tree represented as rows. Each interval is split at the point inside
    it with the most trailing zero bits. That gives two segments in adjacent cells of equal size,
    both touching the shared boundary, so a segment contains a timestamp if its outer endpoint is at
    least as far from that boundary. One running minimum per cell resolves this for all probes, and
    a probe is replicated to one cell for each cell size that its key uses (at most 63).
    """
    start, end = (F.unix_micros(bound_col) + _ORIGIN for bound_col in bound_cols)
    sized_intervals_df = (
        filter_not_null(intervals, *keys)
        .filter(start <= end)
        .withColumn("_size", F.length(F.bin(start.bitwiseXOR(end))) - 1)
    )
    segments_df = sized_intervals_df.select(
        *keys,
        "_size",
        F.explode(F.array(start, end)).alias("_at"),
        F.struct((-start).alias("earliness"), label_col).alias("_candidate"),
    )
    # Segments have a null hash, so they sort before probes at the same position.
    probe_points_df = probes.select(
        "*",
        *alias_columns(_at=F.unix_micros(time_col) + _ORIGIN, _spread=F.xxhash64("*")),
    )

    def match_intervals(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        distinct_sizes = F.collect_set("_size")
        if key_order.sliced:
            df = lookup(df, df.groupBy(*keys).agg(distinct_sizes.alias("_sizes")), keys)
        else:
            df = df.withColumn("_sizes", distinct_sizes.over(Window.partitionBy(*keys)))
        sizes = F.when(F.isnull("_spread"), F.array("_size")).otherwise(F.col("_sizes"))
        cell_points_df = _assign_cells(
            df.withColumn("_size", F.explode_outer(sizes)).drop("_sizes")
        )
        cell_order = replace(key_order, keys=[*keys, "_size", "_cell"])
        matched_df = cell_order.with_running(
            cell_points_df, _best=running_min("_candidate")
        )
        best_label = F.min("_best").getField(label_col).alias(label_col)
        return (
            filter_not_null(matched_df, "_spread")
            .groupBy(*probes.columns)
            .agg(best_label)
        )

    return KeyOrder(keys, ["_position", "_spread"]).transform_derived(
        union_by_name([segments_df, probe_points_df]), match_intervals
    )


def _assign_cells(points: DataFrame) -> DataFrame:
    """Add each point's cell and a position that increases towards the sibling cell's boundary."""
    cell = F.expr("shiftright(_at, _size)")
    position = F.when(cell.bitwiseAND(1) == 0, F.col("_at")).otherwise(-F.col("_at"))
    return points.withColumns({"_cell": cell, "_position": position})


def _as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    match_agg: RunningAggregate,
) -> DataFrame:
    payload_cols = [
        event_time_col,
        *(name for name in events.columns if name not in {*keys, event_time_col}),
    ]
    tagged_events_df = filter_not_null(events, *keys, event_time_col).select(
        *keys,
        *_sort_columns(event_time_col, is_probe=False),
        F.struct(*payload_cols).alias("_mark"),
    )
    tagged_probes_df = probes.select("*", *_sort_columns(probe_time_col, is_probe=True))
    matched_df = KeyOrder(keys, ["_time", "_is_probe", "_spread"]).transform_derived(
        union_by_name([tagged_probes_df, tagged_events_df]),
        lambda df, key_order: key_order.with_running(df, _match=match_agg),
    )
    return (
        matched_df.filter("_is_probe")
        .withColumn("_match", F.when(F.col("_time").isNotNull(), F.col("_match")))
        .select(*probes.columns, "_match.*")
    )


def _sort_columns(time_col: str, is_probe: bool) -> list[Column]:
    """Return sort columns that put events before probes with the same timestamp.

    The row hash acts as a salt, so a hot timestamp can be split across slices.
    """
    return [
        F.col(time_col).alias("_time"),
        F.lit(is_probe).alias("_is_probe"),
        F.xxhash64("*").alias("_spread"),
    ]
