"""Jobs that read raw files: schema inference, bronze ingestion and rescued data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.concurrency import run_concurrently
from wardhouse.functions.times import utc_date
from wardhouse.jobs.defaults import open_warehouse
from wardhouse.operators.drift import RESCUED_DATA_COL, rescued_paths, rescued_values
from wardhouse.operators.joins import lookup
from wardhouse.operators.json_records import recover_truncated_records, split_records
from wardhouse.operators.rows import union_by_name
from wardhouse.operators.schemas import (
    apply_hints,
    describe_schemas,
    infer_record_shapes,
)
from wardhouse.operators.skew import repartition_if_small
from wardhouse.resources import AUDIT_COLUMNS, QUANTITY_HINTS, RESOURCE_TYPES, RESOURCES
from wardhouse.sources.datasets import open_dataset
from wardhouse.warehouse import Warehouse

_RECORD_KEY_COLUMNS = ["file_id", "record_pos", "resource_type", "id"]


def bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream raw files into typed bronze tables and return each record's keys and lineage."""
    files_df = open_dataset(spark, data_dir).landed_pages()
    bronze_df = _load_bronze(open_warehouse(spark, root), files_df, "waiting")
    return bronze_df.select(
        *_RECORD_KEY_COLUMNS,
        "last_updated",
        "date",
        "rescued_paths",
        RESCUED_DATA_COL,
        "extraction_timestamp",
        "api_url_or_params",
    )


def bronze_first_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Infer and freeze each schema from the first day's files, then load the rest against it."""
    warehouse = open_warehouse(spark, root, infer_schemas=True)
    files_df = (
        open_dataset(spark, data_dir)
        .landed_pages()
        .withColumn("day", utc_date("landed_at"))
    )
    first_days_df = files_df.groupBy("resource_type").agg(
        F.min("day").alias("first_day")
    )
    dated_files_df = lookup(files_df, first_days_df, ["resource_type"])
    _load_bronze(warehouse, dated_files_df.filter("day = first_day"), "first")
    bronze_df = _load_bronze(
        warehouse, dated_files_df.filter("day > first_day"), "later"
    )
    return bronze_df.select(*_RECORD_KEY_COLUMNS, "rescued_paths")


def landing_file_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load raw files and record each file's content metrics and batch duration."""
    warehouse = open_warehouse(spark, root, measure_files=True)
    _load_bronze(warehouse, open_dataset(spark, data_dir).landed_pages(), "waiting")
    return warehouse.file_metrics().read().drop("source_file", "load_id")


def schema_inference(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Infer and store each resource's schema from all raw files; return each field path's type."""
    warehouse = open_warehouse(spark, root)
    records_df = _read_raw_records(spark, data_dir)
    schemas = {
        name: warehouse.freeze_schema(
            name, apply_hints(shape.data_type(), QUANTITY_HINTS)
        )
        for name, shape in infer_record_shapes(
            records_df, F.col("resource_type")
        ).items()
    }
    return describe_schemas(spark, schemas, QUANTITY_HINTS, "resource_type")


def rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw value that does not match its resource's schema, with the reason."""
    resource_type = F.col("resource_type")
    schema_mismatches = F.coalesce(
        *(
            F.when(resource_type == resource.name, rescued_values(resource.schema))
            for resource in RESOURCES
        )
    )
    return (
        _read_raw_records(spark, data_dir)
        .select("file_id", "record_pos", "resource_type", F.inline(schema_mismatches))
        .select("file_id", "record_pos", "path", "resource_type", "reason", "raw_value")
    )


def cut_off_record_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete records from truncated raw files that bronze ingestion cannot parse."""
    return recover_truncated_records(
        open_dataset(spark, data_dir).landed_pages()
    ).selectExpr(
        "file_id",
        "record_pos",
        "resource_type",
        "try_variant_get(record, '$.id', 'string') AS id",
        "record_text AS resource",
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_records(
        repartition_if_small(open_dataset(spark, data_dir).landed_pages())
    )


def _load_bronze(warehouse: Warehouse, files_df: DataFrame, name: str) -> DataFrame:
    """Restore and load ``files_df``, then union the common columns of all bronze tables."""
    warehouse.landing.restore(files_df, RESOURCE_TYPES, name)
    tables = run_concurrently(warehouse.spark, warehouse.load_bronze, RESOURCES)
    return union_by_name(
        table.read().select(
            F.lit(resource.name).alias("resource_type"),
            F.col("meta.lastUpdated").alias("last_updated"),
            rescued_paths().alias("rescued_paths"),
            "file_id",
            "record_pos",
            "id",
            "date",
            *AUDIT_COLUMNS,
        )
        for resource, table in zip(RESOURCES, tables, strict=True)
    )
