from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows
from wardhouse.operators import joins
from wardhouse.sources import switched
from wardhouse.sources.switched import SwitchedTable
from wardhouse.sources.tables import Database, Partitioning

TABLE_SCHEMA = "key int, value string"
INITIAL_ROWS = [(1, "a"), (2, "b"), (11, "c"), (21, None)]


def rows(spark, values):
    return spark.createDataFrame(values, TABLE_SCHEMA)


def open_table(database, schema_ddl=TABLE_SCHEMA):
    schema = StructType.fromDDL(schema_ddl)
    partition_expr = F.expr("string(key DIV 10)")
    return database.switched_table(
        "items", schema, "It's for testing", "silver", partition_expr
    )


def replace_rows(table, old_keys, new_rows):
    table.revise(
        lambda existing_df: existing_df.filter(F.col("key").isin(old_keys)),
        lambda _old_df: rows(table.spark, new_rows),
        ["key"],
    )


@pytest.fixture
def table(spark, database):
    items_table = open_table(database)
    items_table.replace(rows(spark, INITIAL_ROWS))
    return items_table


@pytest.fixture
def log(spark, database):
    partitioning = Partitioning("tens", "bigint", F.expr("key DIV 10"))
    log_table = database.table(
        "log",
        StructType.fromDDL(TABLE_SCHEMA),
        "It's for testing",
        "silver",
        partitioning,
    )
    log_table.append(rows(spark, INITIAL_ROWS))
    return log_table


def test_tables_have_comment_and_layer_property(spark, table, log):
    for name in (table.name, log.name):
        assert spark.catalog.getTable(name).description == "It's for testing"
        assert (
            spark.sql(f"SHOW TBLPROPERTIES {name} ('layer')").first().value == "silver"
        )


def test_revise_rewrites_only_changed_partitions_without_duplicates(
    spark, table, tmp_path
):
    files_before = set(tmp_path.rglob("*.parquet"))
    replace_rows(table, [2, 11], [(2, "x"), (11, "c"), (31, "z")])
    assert_same_rows(
        table.read(), [(1, "a"), (2, "x"), (11, "c"), (21, None), (31, "z")]
    )
    written_df = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - files_before)
    )
    assert_same_rows(written_df, [(1, "a"), (2, "x"), (31, "z")])


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_large_partitions_are_copied_without_sorting(
    table, settings, monkeypatch, broadcast_bytes
):
    plans = []
    original_write = SwitchedTable.write_idle

    def capture_plan(self, content, live):
        plans.append(content._jdf.queryExecution().executedPlan().toString())
        original_write(self, content, live)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(switched, "SMALL_PARTITION_BYTES", 0)
    monkeypatch.setattr(SwitchedTable, "write_idle", capture_plan)
    replace_rows(table, [2], [(2, "x")])
    plan_above_scan = plans[0].partition("FileScan")[0]
    assert "HashJoin" in plan_above_scan and "Sort" not in plan_above_scan
    assert ("Exchange" in plan_above_scan) == (broadcast_bytes == 0)


def test_partition_can_be_emptied_and_repopulated(table):
    replace_rows(table, [11], [(11, "d")])
    replace_rows(table, [11], [(3, "moved")])
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "moved"), (21, None)])
    replace_rows(table, [3], [(12, "back")])
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (12, "back"), (21, None)])


def test_failed_write_is_not_visible_to_readers(database, table, monkeypatch):
    original_write = SwitchedTable.write_idle

    def fail_after_partial_write(self, content, live):
        original_write(self, content.filter("key != 1"), live)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SwitchedTable, "write_idle", fail_after_partial_write)
        replace_rows(table, [2], [(2, "x"), (31, "z")])
    assert_same_rows(open_table(database).read(), INITIAL_ROWS)
    table.replace(rows(table.spark, [(11, "only")]))
    assert_same_rows(table.read(), [(11, "only")])


def test_commit_is_atomic_on_crash(database, table, monkeypatch):
    (table.folder / "_LIVE_0").write_text('{"number": 2, "tok')
    assert_same_rows(open_table(database).read(), INITIAL_ROWS)
    with monkeypatch.context() as patch:
        patch.setattr(SwitchedTable, "show_in_catalog", lambda *_: None)
        replace_rows(table, [2, 11], [(2, "x")])
    assert_same_rows(open_table(database).read(), [(1, "a"), (2, "x"), (21, None)])


def test_append_does_not_commit_task_output_from_killed_append(spark, log):
    stale_task_dir = log.folder / "_temporary/0/task_202501010000_0001_m_000000/tens=3"
    rows(spark, [(31, "z")]).write.parquet(stale_task_dir.path)
    log.append(rows(spark, [(31, "z")]))
    assert_same_rows(log.read(), [*INITIAL_ROWS, (31, "z")])


def test_missing_uses_null_safe_comparison(spark, log):
    incoming_df = rows(spark, [(21, None), (1, "a"), (1, None), (1, None), (40, "d")])
    assert_same_rows(log.missing(incoming_df), [(1, None), (40, "d")])


def test_new_database_registers_tables_from_existing_files(spark, database, table, log):
    replace_rows(table, [2], [(2, "x")])
    other_db = Database(spark, database.root.path, f"{database.name}_again")
    assert_same_rows(
        open_table(other_db).read(), [INITIAL_ROWS[0], (2, "x"), *INITIAL_ROWS[2:]]
    )
    assert_same_rows(
        other_db.table("log", log.read().schema, "", "", log.partitioning).read(),
        INITIAL_ROWS,
    )


def test_added_column_is_null_in_existing_rows(database, table):
    evolved_table = open_table(database, "key int, value string, note string")
    assert_same_rows(evolved_table.read(), [(*row, None) for row in INITIAL_ROWS])


def test_rejects_existing_table_name_at_different_location(
    spark, database, table, tmp_path
):
    with pytest.raises(ValueError, match="exists, but not in"):
        open_table(Database(spark, str(tmp_path / "other"), database.name))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_incompatible_file_layout_raises_instead_of_reading_as_empty(spark, database):
    rows(spark, INITIAL_ROWS).write.parquet((database.root / "items").path)
    with pytest.raises(ValueError, match="another layout"):
        open_table(database)


def test_readers_see_previous_snapshot_until_publish_completes(
    spark, database, tmp_path
):
    report = database.publish("report", rows(spark, INITIAL_ROWS), "", "gold")
    snapshot_df = spark.table(report.name)
    failing_df = rows(spark, INITIAL_ROWS).selectExpr(
        "key", "IF(key > 20, raise_error('made up'), 'x') AS value"
    )
    with pytest.raises(PySparkException, match="made up"):
        database.publish("report", failing_df, "", "gold")
    spark.catalog.refreshTable(report.name)
    assert_same_rows(spark.table(report.name), INITIAL_ROWS)
    database.publish("report", rows(spark, [(9, "z")]), "", "gold")
    assert_same_rows(spark.table(report.name), [(9, "z")])
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    database.publish("report", rows(spark, []), "", "gold")
    assert spark.table(report.name).isEmpty()
    assert len({file.parent for file in Path(tmp_path).rglob("*.parquet")}) == 2
