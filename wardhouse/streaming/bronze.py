"""Ingest raw pages into typed, append-only bronze tables."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.operators.drift import RESCUED_DATA_COL, column_type, rescue_drift
from wardhouse.operators.json_records import page_state, split_records
from wardhouse.operators.rows import values_to_df
from wardhouse.operators.schemas import apply_hints, infer_record_shapes
from wardhouse.operators.skew import repartition_if_small
from wardhouse.sources.files import Location
from wardhouse.sources.tables import Partitioning, Table
from wardhouse.streaming.batches import process_available_batches

# Each load has its own partition, so a retry overwrites it instead of creating duplicates.
LOAD_ID = "load_id"
BY_LOAD = Partitioning(LOAD_ID, "string")

_ADDED_COLUMNS = (
    f"date date, {RESCUED_DATA_COL} string, extraction_timestamp timestamp, api_url_or_params string, "
    f"source_file string, file_id bigint, record_pos int, is_corrupt boolean, {LOAD_ID} string"
)
_FILE_KEYS = ["source_file", "file_id"]


def infer_initial_schema(
    pages: DataFrame, base_schema: StructType, hints: StructType
) -> StructType:
    """Extend ``base_schema`` with the fields found in ``pages``. Hinted types take precedence."""
    records_df = split_records(repartition_if_small(pages))
    schema = infer_record_shapes(records_df, F.lit("all"))["all"].data_type(base_schema)
    return apply_hints(
        schema, StructType([hint for hint in hints if hint.name in schema.names])
    )


def bronze_schema(schema: StructType) -> StructType:
    """Return the bronze table schema: the record ``schema`` plus metadata columns."""
    metadata_schema = StructType.fromDDL(_ADDED_COLUMNS)
    return StructType([*column_type(schema, metadata_schema.names), *metadata_schema])


def bronze_rows(
    pages: DataFrame,
    schema: StructType,
    source_url: str,
    load_time: Column | None = None,
) -> DataFrame:
    """Parse raw ``pages`` into one typed row per record, with rescued data and lineage.

    ``load_time`` may reference columns of ``pages``. It defaults to the batch timestamp.
    """
    lineage_cols = {
        "extraction_timestamp": (
            F.current_timestamp() if load_time is None else load_time
        ),
        "api_url_or_params": F.lit(source_url),
    }
    records_df = split_records(pages.withColumns(lineage_cols).drop("landed_at"))
    flagged_df = records_df.withColumn("is_corrupt", F.col("record").isNull())
    return rescue_drift(flagged_df, schema, reserved=[LOAD_ID])


def file_metrics(pages: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Compute the size, state and loaded row counts for each raw file in ``pages``."""
    state = page_state(F.col("content"))
    files_df = (
        pages.withColumn("state", state)
        .groupBy(F.struct(*_FILE_KEYS).alias("file"))
        .agg(
            F.sum(F.octet_length("content")).alias("size_bytes"),
            F.expr("IF(min(state) = max(state), min(state), 'mixed')").alias(
                "file_state"
            ),
        )
    )
    is_parsed = ~F.col("is_corrupt")
    count_exprs = {
        "rows_loaded": F.count("*"),
        "corrupt_rows": F.count_if("is_corrupt"),
        "drifted_rows": F.count_if(is_parsed & F.col(RESCUED_DATA_COL).isNotNull()),
        "keyless_rows": F.count_if(is_parsed & F.col("id").isNull()),
    }
    row_counts_df = loaded_df.groupBy(F.struct(*_FILE_KEYS).alias("file")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return (
        files_df.join(row_counts_df, "file", "left")
        .fillna(0, list(count_exprs))
        .select("file.*", "size_bytes", "file_state", *count_exprs)
    )


def record_empty_files(
    paths: Sequence[str], resource_type: str, metrics: Table
) -> None:
    """Add a ``metrics`` row for each zero-byte file, since readers produce no rows for them."""
    if not paths:
        return
    labels = {
        "resource_type": resource_type,
        LOAD_ID: f"{resource_type.lower()}-empty-files",
    }
    values = dict.fromkeys(metrics.read().drop(*_FILE_KEYS).columns, 0) | labels
    values |= {"file_id": None, "file_state": "empty"}
    existing_df = (
        metrics.read().filter(F.col(LOAD_ID) == labels[LOAD_ID]).select("source_file")
    )
    new_files_df = values_to_df(metrics.spark, "source_file", paths).join(
        existing_df, "source_file", "left_anti"
    )
    if not new_files_df.isEmpty():
        columns = {name: F.lit(value) for name, value in values.items()}
        metrics.overwrite(existing_df.union(new_files_df).withColumns(columns))


def load_pages(
    pages: DataFrame,
    parse_pages: Callable[[DataFrame], DataFrame],
    bronze: Table,
    checkpoint_path: str,
    resource_type: str,
    metrics: Table | None = None,
) -> None:
    """Append new files from the ``pages`` stream to ``bronze``, optionally recording ``metrics``.

    Load IDs are derived from batch IDs. A new checkpoint would restart at batch 0 and overwrite
    existing loads, so it raises ``RuntimeError`` if the table already contains streamed loads.
    """
    prefix = f"{resource_type.lower()}-batch-"
    is_new_checkpoint = not Location(bronze.spark, checkpoint_path).has_match(
        "offsets/[0-9]*"
    )
    if is_new_checkpoint and any(
        load_id.startswith(prefix) for load_id in bronze.partitions()
    ):
        raise RuntimeError(
            f"{bronze.name} holds loads that {checkpoint_path} knows nothing of"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = F.lit(f"{prefix}{batch_id:06d}")
        start_time = time.monotonic()
        bronze.overwrite(
            parse_pages(repartition_if_small(batch_df)).withColumn(LOAD_ID, load_id)
        )
        if metrics is None:
            return
        batch_cols = {
            "resource_type": F.lit(resource_type),
            "processing_ms": F.lit(int(1000 * (time.monotonic() - start_time))),
            LOAD_ID: load_id,
        }
        loaded_df = bronze.read().filter(F.col(LOAD_ID) == load_id)
        metrics.overwrite(file_metrics(batch_df, loaded_df).withColumns(batch_cols))

    process_available_batches(pages, write_batch, checkpoint_path)
