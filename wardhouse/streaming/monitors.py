"""Streaming schema drift and volume metrics for the bronze feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.functions.json_text import is_json_object
from wardhouse.functions.times import utc_hour
from wardhouse.operators.drift import CORRUPT, RESCUED_DATA_COL
from wardhouse.operators.rows import filter_not_null, union_by_name
from wardhouse.plans.loads import VERSION_KEYS, union_deliveries
from wardhouse.resources import Resource
from wardhouse.scratch import cached
from wardhouse.sources.switched import SwitchedTable
from wardhouse.sources.tables import Database, Partitioning, by_month
from wardhouse.streaming.batches import process_available_batches

_SEEN_VERSIONS_SCHEMA = (
    "resource_type string, id string, updated_at timestamp, batch_id bigint"
)
_HOURLY_COUNTS_SCHEMA = (
    "resource_type string, hour_start timestamp, deliveries bigint, versions bigint, "
    "last_extracted timestamp"
)


def update_drift_register(
    database: Database, bronze_streams: Mapping[Resource, DataFrame]
) -> SwitchedTable:
    """Update the row count and the first and last load time of each rescued field path.

    The streaming state holds one row per resource and path.
    """
    rescued = F.col(RESCUED_DATA_COL)
    paths = F.when(
        is_json_object(rescued), F.array_distinct(F.json_object_keys(rescued))
    )
    drift_df = (
        filter_not_null(union_deliveries(bronze_streams), RESCUED_DATA_COL)
        .withColumn("path", F.explode(paths.otherwise(F.lit([CORRUPT]))))
        .groupBy("resource_type", "path")
        .agg(
            F.count("*").alias("rescued_rows"),
            F.min("extraction_timestamp").alias("first_seen"),
            F.max("extraction_timestamp").alias("last_seen"),
        )
    )
    drift_table = database.switched_table(
        "drift_register",
        drift_df.schema,
        "Fields that did not fit the bronze schema",
        "ops",
    )
    process_available_batches(
        drift_df,
        lambda totals_df, _batch_id: drift_table.replace(totals_df.hint("rebalance")),
        database.checkpoint("drift_register"),
        output_mode="complete",
    )
    return drift_table


def update_hourly_counts(
    database: Database, bronze_streams: Mapping[Resource, DataFrame]
) -> SwitchedTable:
    """Update the counts of delivered records and distinct versions per resource and update hour.

    A version is counted in the first batch that contains it. Seen versions are tracked in a table
    rather than in streaming state, because the set is unbounded. Each batch overwrites its own
    partial counts, which are then summed, so replaying a batch does not double count.
    """
    schema = StructType.fromDDL(_HOURLY_COUNTS_SCHEMA)
    seen_versions = database.table(
        "hourly_seen_versions",
        StructType.fromDDL(_SEEN_VERSIONS_SCHEMA),
        "The batch that first brought each version",
        "ops",
        by_month("updated_at"),
    )
    batch_counts = database.table(
        "hourly_tallies",
        schema,
        "What each batch added",
        "ops",
        Partitioning("batch_id", "bigint"),
    )
    hourly_counts = database.switched_table(
        "hourly_update_counts", schema, "Source changes per hour", "ops"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id)
        with cached(batch_df):
            seen_versions.append(
                seen_versions.missing(batch_df.select(*VERSION_KEYS)).withColumn(
                    "batch_id", batch_id_col
                )
            )
            new_versions_df = seen_versions.read().filter(
                F.col("batch_id") == batch_id_col
            )
            batch_counts.overwrite(
                _count_by_hour(batch_df, new_versions_df).withColumn(
                    "batch_id", batch_id_col
                )
            )
        hourly_counts.replace(_sum_hourly_counts(batch_counts.read()))

    valid_df = filter_not_null(union_deliveries(bronze_streams), *VERSION_KEYS).drop(
        RESCUED_DATA_COL
    )
    process_available_batches(
        valid_df, write_batch, database.checkpoint("hourly_update_counts")
    )
    return hourly_counts


def _count_by_hour(deliveries_df: DataFrame, new_versions_df: DataFrame) -> DataFrame:
    count_dfs = [
        deliveries_df.selectExpr(
            "*", "1 AS deliveries", "extraction_timestamp AS last_extracted"
        ),
        new_versions_df.selectExpr("*", "1 AS versions"),
    ]
    return _sum_hourly_counts(
        union_by_name(count_dfs).withColumn("hour_start", utc_hour("updated_at"))
    )


def _sum_hourly_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("resource_type", "hour_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.coalesce(F.sum("versions"), F.lit(0)).alias("versions"),
        F.max("last_extracted").alias("last_extracted"),
    )
