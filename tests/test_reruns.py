"""Test rerunning jobs that write tables against the same storage root."""

import pytest

from tests.comparing import assert_same_rows, collect_rows
from wardhouse.jobs.catalog import JOBS


@pytest.fixture
def run_twice(spark, odd_dir, tmp_path):
    return lambda job: [
        collect_rows(JOBS[job](spark, odd_dir, root=str(tmp_path))) for _ in range(2)
    ]


@pytest.mark.parametrize("name", ["landing_file_metrics", "load_quality_metrics"])
def test_rerun_does_not_duplicate_metrics(run_twice, name):
    assert_same_rows(*run_twice(name))


def test_republishing_writes_no_new_files(spark, odd_dir, tmp_path):
    files_per_run = []
    for _ in range(2):
        JOBS["gold_encounter_master"](spark, odd_dir, root=str(tmp_path))
        files_per_run.append(set(tmp_path.rglob("*.parquet")))
    assert files_per_run[0] and files_per_run[0] == files_per_run[1]


def test_history_merge_is_idempotent(run_twice):
    first_run, second_run = run_twice("history_late_merge")
    assert len({action for *_, action in first_run}) == 5
    assert_same_rows(second_run, [(*version, "unchanged") for *version, _ in first_run])


def test_each_run_adds_one_audit_row_per_resource(run_twice):
    first_run, second_run = run_twice("audit_log_append")
    assert len(second_run) == len(first_run) + 4
    assert set(second_run) == set(first_run)
