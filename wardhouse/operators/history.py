"""SCD Type 2 history from a change feed that may contain late, duplicate or conflicting records.

A version is identified by a key and a sequence value. It is valid from ``__START_AT`` (inclusive)
to ``__END_AT`` (exclusive), which is null on the key's single current row. Every function returns
the same result regardless of how the changes are ordered, batched or duplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup, split_by_bloom_filter
from wardhouse.operators.ordered import KeyOrder, running_max
from wardhouse.operators.rows import max_row_per_key, filter_not_null

START_AT_COL = "__START_AT"
END_AT_COL = "__END_AT"


@dataclass(frozen=True)
class Versioning:
    """The columns that identify and order the records of a change feed.

    Duplicates of a version are resolved by the greatest ``tiebreak``, then by the greatest
    remaining columns in column order, so the result never depends on partitioning.
    """

    keys: tuple[str, ...]
    sequence: str
    tiebreak: tuple[str, ...] = ()

    @property
    def version(self) -> list[str]:
        """The columns that identify a version."""
        return [*self.keys, self.sequence]

    @property
    def in_order(self) -> KeyOrder:
        """The ordering of each key's versions, from oldest to newest."""
        return KeyOrder(self.keys, [self.sequence])

    def precedence(self, changes: DataFrame) -> list[str]:
        """Return the columns that rank duplicates of a version, most significant first."""
        excluded_cols = {*self.version, *self.tiebreak}
        return [
            *self.tiebreak,
            *(name for name in changes.columns if name not in excluded_cols),
        ]


def filter_valid_changes(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Drop changes with a null key or sequence value, since they cannot be versioned."""
    return filter_not_null(changes, *versioning.version)


def deduplicate_versions(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the highest-precedence record for each version."""
    valid_df = filter_valid_changes(changes, versioning)
    return max_row_per_key(valid_df, versioning.version, versioning.precedence(changes))


def deduplicate_versions_with_counts(
    changes: DataFrame, versioning: Versioning, *extra_aggs: Column
) -> DataFrame:
    """Like ``deduplicate_versions``, but add a ``deliveries`` count and any ``extra_aggs``."""
    top_record = F.max(F.struct(*versioning.precedence(changes))).alias("_winner")
    return (
        filter_valid_changes(changes, versioning)
        .groupBy(*versioning.version)
        .agg(top_record, F.count("*").alias("deliveries"), *extra_aggs)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def latest_versions(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the latest version of each key without building the full history."""
    order_cols = [versioning.sequence, *versioning.precedence(changes)]
    latest_df = max_row_per_key(
        filter_not_null(changes, *versioning.keys), versioning.keys, order_cols
    )
    # Null sequences rank last. Filtering them afterwards avoids parsing the column twice.
    return filter_not_null(latest_df, versioning.sequence)


def version_history(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Build the history with one row per version, end-dated by the key's next version.

    Non-skewed keys are deduplicated and sorted in a single shuffle. Hot keys are deduplicated
    before their shuffle and sorted in range-partitioned slices.
    """
    sequence_col = versioning.sequence

    def end_date_versions(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        deduped_df = max_row_per_key(
            df, versioning.version, versioning.precedence(changes)
        )
        end_dated_df = key_order.with_next(
            deduped_df.withColumn(START_AT_COL, F.col(sequence_col)),
            **{END_AT_COL: sequence_col}
        )
        # A null sequence sorts first and ends no version. Filtering it last avoids a second parse.
        return filter_not_null(end_dated_df, sequence_col)

    return versioning.in_order.transform(
        filter_not_null(changes, *versioning.keys), end_date_versions
    )


def affected_versions(
    history: DataFrame, changes: DataFrame, versioning: Versioning
) -> DataFrame:
    """Return the ``history`` rows that ``changes`` may redeliver or give a new end time.

    Versions that ended before a key's earliest change are excluded, which keeps incremental updates
    to a long history cheap. A Bloom filter prunes the rows of other keys before the shuffle.
    """
    changes_by_key = filter_valid_changes(changes, versioning).groupBy(*versioning.keys)
    earliest_df = changes_by_key.agg(F.min(versioning.sequence).alias("_earliest"))
    is_affected = F.col(END_AT_COL).isNull() | (F.col(END_AT_COL) > F.col("_earliest"))
    candidates_df, _ = split_by_bloom_filter(history, changes, versioning.keys)
    matched_df = lookup(candidates_df, earliest_df, versioning.keys, "inner")
    return matched_df.filter(is_affected).select(history.columns)


def classify_merge_actions(
    before: DataFrame, after: DataFrame, versioning: Versioning
) -> DataFrame:
    """Label each row of the history ``after`` a merge with the ``merge_action`` applied to it.

    A new version is ``inserted``, or ``inserted_late`` if a later one already existed. An existing
    version is ``end_changed``, ``redelivered`` if another delivery replaced it, or ``unchanged``.
    """
    keys = list(versioning.keys)
    delivery = F.struct(*versioning.tiebreak)
    existing_df = before.select(
        *keys,
        START_AT_COL,
        F.col(END_AT_COL).alias("_end"),
        delivery.alias("_delivery")
    )
    latest_df = current_rows(before).select(*keys, F.col(START_AT_COL).alias("_newest"))
    is_new = F.isnull("_delivery")
    action = (
        F.when(is_new & (F.col("_newest") > F.col(START_AT_COL)), "inserted_late")
        .when(is_new, "inserted")
        .when(~F.col(END_AT_COL).eqNullSafe(F.col("_end")), "end_changed")
        .when(delivery != F.col("_delivery"), "redelivered")
        .otherwise("unchanged")
    )
    joined_df = lookup(
        after.join(existing_df, [*keys, START_AT_COL], "left"), latest_df, keys
    )
    return joined_df.select(*after.columns, action.alias("merge_action"))


def collapse_unchanged(
    history: DataFrame, versioning: Versioning, untracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions that differ only in ``untracked_cols`` into one row.

    A merged row covers their combined validity period, takes the last version's values and stores
    the count in ``versions_merged``. Nothing is merged unless the sequence column is untracked.
    """
    keys = versioning.keys
    ignored_cols = {*keys, *untracked_cols, START_AT_COL, END_AT_COL}
    tracked_values = F.struct(
        *(name for name in history.columns if name not in ignored_cols)
    )
    payload = F.struct(
        *(name for name in history.columns if name not in {*keys, START_AT_COL})
    )
    run_start = F.when(
        ~tracked_values.eqNullSafe(F.col("_before")), F.col(START_AT_COL)
    )

    def collapse_runs(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        flagged_df = key_order.with_previous(df, _before=tracked_values).withColumn(
            "_opens", run_start
        )
        return (
            key_order.with_running(
                flagged_df.drop("_before"), _opened=running_max("_opens")
            )
            .groupBy(*keys, F.coalesce("_opens", "_opened").alias("_run"))
            .agg(
                F.max_by(payload, START_AT_COL).alias("_last"),
                F.count("*").alias("versions_merged"),
            )
            .select(
                *keys, F.col("_run").alias(START_AT_COL), "_last.*", "versions_merged"
            )
            .select(*history.columns, "versions_merged")
        )

    return versioning.in_order.transform(history, collapse_runs)


def current_rows(history: DataFrame) -> DataFrame:
    """Return the current (open-ended) row for each key."""
    return history.filter(F.col(END_AT_COL).isNull())


def valid_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each key that was valid at ``as_of``."""
    still_valid = F.col(END_AT_COL).isNull() | (F.col(END_AT_COL) > as_of)
    return history.filter((F.col(START_AT_COL) <= as_of) & still_valid)
