"""Test physical plan properties that affect scalability on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql_definition, assert_same_rows
from wardhouse import OBSERVATION, PATIENT, Warehouse
from wardhouse.concurrency import run_concurrently
from wardhouse.jobs import histories, quality, reports
from wardhouse.jobs.catalog import JOBS
from wardhouse.operators import skew
from wardhouse.operators.history import Versioning, version_history
from wardhouse.operators.joins import join_children, join_many_to_many, lookup
from wardhouse.operators.ordered import KeyOrder, running_sum
from wardhouse.operators.skew import HOT_KEY_ROWS_CONF
from wardhouse.scratch import (
    materialize,
    materialize_result,
    scratch_folder,
    scratch_scope,
)
from wardhouse.sources.datasets import Dataset

ROWS = 30_000
REPORT_MODULES = {module.__name__ for module in (histories, quality, reports)}
REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in REPORT_MODULES and "root" not in job.__annotations__
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def crowded(spark, settings):
    """Return a skewed DataFrame in which every other row has key 0."""
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.range(0, ROWS, 1, 12).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id AS at"
    )


def largest_task_share(df):
    """Return the largest per-partition count as a fraction of ROWS.

    Counts the last column so that the optimizer cannot prune the window that computes it.
    """
    counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count(df.columns[-1]).alias("rows")
    )
    return counts_df.agg(F.max("rows")).first()[0] / ROWS


def test_window_operators_split_hot_key_across_tasks(crowded):
    key_order = KeyOrder(["key"], ["at"])
    lagged_df = key_order.with_previous(crowded, before="at")
    totals_df = key_order.with_running(crowded, total=running_sum("at"))
    assert largest_task_share(lagged_df) < 0.2
    assert largest_task_share(totals_df) < 0.2


def test_slices_stay_consistent_when_shuffle_output_is_lost(spark, crowded):
    sc = spark.sparkContext._jsc.sc()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    first_shuffle_id = sc.newShuffleId()
    numbered_df = KeyOrder(["key"], ["at"]).with_running(
        crowded, earlier=running_sum(F.lit(1))
    )
    expected = [
        (0, pos, pos // 2) if pos % 2 == 0 else (pos, pos, 0) for pos in range(ROWS)
    ]
    assert_same_rows(numbered_df, expected)
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 1, spark_env.blockManager().shuffleServerId()
        )
    assert len(shuffle_ids) == 4
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize(
    "join",
    [
        lookup,
        lambda child_df, parent_df, keys: join_children(parent_df, child_df, keys),
    ],
)
def test_skew_join_applies_between_aggregations_on_join_key(crowded, settings, join):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    parent_df = crowded.groupBy("key").agg(F.max("at").alias("last"))
    totals_df = (
        join(crowded, parent_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("last") - F.col("at")))
    )
    totals_df.collect()
    assert "skew=true" in get_executed_plan(totals_df)


def test_version_history_without_skew_uses_one_shuffle(crowded):
    changes_df = crowded.where("key != 0").withColumn("value", -F.col("at"))
    history_df = version_history(changes_df, Versioning(("key",), "at"))
    assert get_executed_plan(history_df).count("Exchange") == 1


def test_current_records_use_map_side_deduplication_and_column_pruning(
    spark, settings, sample_dir
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_executed_plan(
        Dataset(spark, sample_dir).current(OBSERVATION, through="patient_reference")
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert "valueString" not in plan and "_rescued_data" not in plan


def test_current_rows_are_read_from_open_partitions_only(database):
    current_df = Warehouse(database, "https://clinic.example").current(PATIENT)
    assert re.search(
        r"PartitionFilters: .*StartsWith\(stored_period#\d+, open-\)",
        get_executed_plan(current_df),
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("patient_timeline", 1),
        ("observation_rolling_baseline", 1),
        ("observation_encounter_attribution", 1),
        ("encounter_patient_at_admission", 1),
        ("readmissions_30_day", 1),
        ("measurements_around_diagnosis", 2),
    ],
)
def test_window_job_shuffle_count_without_skew(
    spark, settings, odd_dir, name, shuffles
):
    settings({HOT_KEY_ROWS_CONF: "5000"})
    result_df = JOBS[name](spark, odd_dir)
    assert get_executed_plan(result_df).count("Exchange") == shuffles
    assert_matches_sql_definition(result_df, name, odd_dir)


@pytest.mark.parametrize("keys", ["key != 0", "key = 0"])
def test_window_parallelism_scales_with_row_count(crowded, settings, monkeypatch, keys):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(skew, "WINDOW_TASK_ROWS", ROWS // 100, raising=False)
    totals_df = KeyOrder(["key"], ["at"]).transform_derived(
        crowded.where(keys),
        lambda df, order: order.with_running(df, total=running_sum("at")),
    )
    assert largest_task_share(totals_df) < 0.1
    assert get_executed_plan(totals_df).count("Exchange") == (
        5 if keys == "key = 0" else 1
    )


@pytest.mark.parametrize("name", ["observation_rolling_baseline", "patient_timeline"])
def test_window_results_are_independent_of_task_size(
    spark, monkeypatch, sample_dir, name
):
    monkeypatch.setattr(skew, "WINDOW_TASK_ROWS", 1000)
    assert_matches_sql_definition(JOBS[name](spark, sample_dir), name, sample_dir)


def test_many_to_many_join_splits_single_key_across_tasks(spark, settings):
    settings({"spark.sql.shuffle.partitions": "24"})
    left_df, right_df = (
        spark.range(n_rows).selectExpr("0 AS key", f"id AS at_{n_rows}")
        for n_rows in (200, 150)
    )
    assert largest_task_share(join_many_to_many(left_df, right_df, ["key"])) < 0.25


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, settings, odd_dir, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    assert not re.findall(
        r"Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_intermediate_data_is_deleted_on_scope_exit(spark):
    def is_materialized(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    intermediate_dfs = []

    def compute_result():
        intermediate_dfs.extend(
            run_concurrently(
                spark, lambda n: materialize(spark.range(n), "step"), [1, 2]
            )
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    with scratch_scope():
        result_df = materialize_result(compute_result, "result")
        assert result_df.count() == 3 and not any(
            map(is_materialized, intermediate_dfs)
        )
    assert not is_materialized(result_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_sc), "probe")
