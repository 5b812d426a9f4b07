"""Recovery drills that inject failures mid-write to verify that no data is lost."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.rows import values_to_df, union_by_name
from wardhouse.plans.marts import Mart
from wardhouse.sources.switched import Content, SwitchedTable
from wardhouse.sources.tables import Database, StoredTable
from wardhouse.warehouse import Warehouse


class PlannedStop(Exception):
    """Raised by a recovery drill to simulate a write failure."""


def interrupt_refresh(warehouse: Warehouse, load_time: Column | None = None) -> None:
    """Run a refresh that loads bronze, then aborts halfway through each silver history write."""
    try:
        _with_injected_failure(warehouse, "silver_").refresh(load_time=load_time)
    except StreamingQueryException as exc:
        if PlannedStop.__name__ not in str(exc):
            raise


def interrupt_publish(
    warehouse: Warehouse, mart: Mart, as_of: date | None = None
) -> PlannedStop:
    """Abort a mart publish after about half its rows are written and return the exception."""
    try:
        _with_injected_failure(warehouse, mart.name).publish(mart, as_of, force=True)
    except PlannedStop as exc:
        return exc
    raise RuntimeError(f"The publish of {mart.name} was not interrupted")


def table_counts(
    tables: Mapping[str, StoredTable], id_column: int | str = 0
) -> DataFrame:
    """Count rows and distinct ``id_column`` values (default: first column) in each table."""
    dfs_by_table = {name: table.read() for name, table in tables.items()}
    ids_df = union_by_name(
        df.select(F.lit(name).alias("table_name"), df[id_column].alias("id"))
        for name, df in dfs_by_table.items()
    )
    counts_df = ids_df.groupBy("table_name").agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )
    table_names_df = values_to_df(ids_df.sparkSession, "table_name", list(tables))
    return table_names_df.join(counts_df, "table_name", "left").fillna(0)


def _with_injected_failure(warehouse: Warehouse, prefix: str) -> Warehouse:
    return replace(warehouse, database=_FailingDatabase(warehouse.database, prefix))


class _FailingTable(SwitchedTable):
    def write_idle(self, df: DataFrame, live_manifest: Content) -> None:
        super().write_idle(df.filter(F.xxhash64(df[0]) < 0), live_manifest)
        raise PlannedStop(f"The recovery drill stopped the write to {self.name}")


class _FailingDatabase(Database):
    def __init__(self, database: Database, prefix: str):
        super().__init__(database.spark, database.root.path, database.name)
        self._prefix = prefix

    def switched_table(self, name: str, *table_args) -> SwitchedTable:
        table = super().switched_table(name, *table_args)
        return _FailingTable(**vars(table)) if name.startswith(self._prefix) else table
