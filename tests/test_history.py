"""Test that history tables match a full rebuild regardless of batching, ordering or interruption."""

from itertools import groupby

import hypothesis
import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wardhouse.operators.history import (
    Versioning,
    collapse_unchanged,
    current_rows,
    latest_versions,
    valid_at,
    version_history,
)
from wardhouse.operators.skew import build_hot_key_filter
from wardhouse.scratch import scratch_folder
from wardhouse.sources.tables import Database
from wardhouse.streaming.silver import merge_history

VERSIONING = Versioning(("key",), "sequence", ("load",))


def create_changes_df(spark, changes):
    return spark.createDataFrame(
        changes, "key string, sequence int, value string, load int"
    )


def expected_history(changes):
    deduplicated = {}
    for change in sorted(changes, key=lambda c: (c[3], c[2] is not None, c[2] or "")):
        if None not in change[:2]:
            deduplicated[change[:2]] = change
    return [
        (
            *change,
            sequence,
            min(
                (s for k, s in deduplicated if k == key and s > sequence), default=None
            ),
        )
        for (key, sequence), change in deduplicated.items()
    ]


change_strategy = st.tuples(
    st.sampled_from(["a", "a", "", None]),
    st.none() | st.integers(1, 5),
    st.sampled_from(["A", "B", None]),
    st.integers(1, 2),
)


@hypothesis.settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(change_strategy, min_size=2, max_size=9), min_size=2, max_size=3)
)
@example(
    [[("a", 1, "A", 1), ("a", 3, "A", 1)], [("a", 2, "B", 2), ("a", 0, None, 2)], []]
)
@example([[("a", 1, "B", 1), ("a", 2, "B", 2)], [("a", 1, "A", 2), ("a", 2, "A", 2)]])
def test_incremental_merges_match_full_rebuild(spark, batches):
    schema = version_history(create_changes_df(spark, []), VERSIONING).schema
    database = Database(spark, scratch_folder(spark, "history"))
    partition_expr = F.expr("coalesce(string(__END_AT DIV 2), 'open')")
    history_table = database.switched_table(
        "history", schema, "", "silver", partition_expr
    )
    for batch in batches:
        merge_history(history_table, create_changes_df(spark, batch), VERSIONING)
    assert_same_rows(
        history_table.read(),
        expected_history([row for batch in batches for row in batch]),
    )


SKEWED_CHANGES = [
    (key, n % 37, "ABA"[n % 37 // 13], n % 3)
    for n in range(120)
    for key in ("hot", "warm")
]
SKEWED_CHANGES += [
    ("cold", 1, "A", 1),
    ("cold", 2, None, 1),
    ("cold", 3, None, 2),
    ("void", None, "A", 1),
]


@pytest.mark.parametrize(("tasks", "crowded_keys"), [("1", 1), ("7", 2)])
def test_history_is_consistent_for_hot_and_regular_keys(
    spark, settings, tasks, crowded_keys
):
    settings({"spark.sql.shuffle.partitions": tasks})
    changes_df = create_changes_df(spark, SKEWED_CHANGES)
    assert (
        changes_df.filter(build_hot_key_filter(changes_df, ["key"])).count()
        == 120 * crowded_keys
    )
    assert_same_rows(
        version_history(changes_df, VERSIONING), expected_history(SKEWED_CHANGES)
    )


def test_current_and_point_in_time_queries(spark):
    changes_df = create_changes_df(spark, SKEWED_CHANGES)
    expected = expected_history(SKEWED_CHANGES)
    history_df = version_history(changes_df, VERSIONING)
    expected_current = [row for row in expected if row[-1] is None]
    assert_same_rows(current_rows(history_df), expected_current)
    assert_same_rows(
        latest_versions(changes_df, VERSIONING), [row[:4] for row in expected_current]
    )
    assert_same_rows(valid_at(history_df, 2), [row for row in expected if row[1] == 2])


def test_only_tracked_column_changes_create_new_versions(spark):
    history_df = version_history(create_changes_df(spark, SKEWED_CHANGES), VERSIONING)
    versions = sorted(expected_history(SKEWED_CHANGES), key=lambda row: row[:2])
    runs = [list(run) for _, run in groupby(versions, key=lambda row: (row[0], row[2]))]
    assert_same_rows(
        collapse_unchanged(history_df, VERSIONING, ["sequence", "load"]),
        [(*run[-1][:4], run[0][4], run[-1][5], len(run)) for run in runs],
    )
    assert_same_rows(
        collapse_unchanged(history_df, VERSIONING, ["load"]),
        [(*row, 1) for row in versions],
    )
