"""Data loss in flattening: unparseable timestamps, dropped array elements and rescued values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.json_text import parse_strict_variant, get_variant_string
from wardhouse.functions.paths import extract_path
from wardhouse.functions.times import parse_instant, utc_month
from wardhouse.operators.drift import RESCUED_DATA_COL
from wardhouse.operators.history import END_AT_COL, START_AT_COL
from wardhouse.operators.rows import alias_columns, union_by_name
from wardhouse.plans.observations import filter_measurements
from wardhouse.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    UPDATED_AT,
    Resource,
)

# Array fields that commonly have multiple elements in the source data.
MONITORED_ARRAYS = {
    PATIENT: ("name", "name[0].given", "telecom", "address", "communication"),
    ENCOUNTER: ("participant", "type", "reasonCode"),
    CONDITION: ("code.coding",),
    OBSERVATION: ("category", "code.coding"),
}

_PLAIN_NUMBER = r"^ *-?[0-9]+(?:\.[0-9]+)? *\z"


def unparseable_times(bronze: Mapping[Resource, DataFrame]) -> DataFrame:
    """Count occurrences of each date or timestamp string that flattening parses to null."""

    def explode_time_fields(resource: Resource, df: DataFrame) -> DataFrame:
        time_fields = [
            F.struct(
                alias_columns(
                    field=F.lit(attribute.path), raw_value=extract_path(attribute.path)
                )
            )
            for attribute in (UPDATED_AT, *resource.attributes)
            if attribute.is_time
        ]
        return df.select(
            F.lit(resource.name).alias("resource_type"),
            "id",
            F.inline(F.array(time_fields)),
        )

    raw_value = F.col("raw_value")
    return (
        union_by_name(
            explode_time_fields(resource, df) for resource, df in bronze.items()
        )
        .filter(raw_value.isNotNull() & parse_instant(raw_value).isNull())
        .groupBy("resource_type", "id", "field", "raw_value")
        .agg(F.count("*").alias("deliveries"))
    )


def first_element_loss(bronze: Mapping[Resource, DataFrame]) -> DataFrame:
    """Count rows by size for each monitored array, and the elements dropped after the first."""

    def build_array_stats(path: str) -> Column:
        length = F.array_size(extract_path(path))
        return F.struct(
            alias_columns(
                path=F.lit(path),
                missing_rows=F.count_if(length.isNull()),
                empty_rows=F.count_if(length == 0),
                single_rows=F.count_if(length == 1),
                multiple_rows=F.count_if(length > 1),
                dropped_elements=F.zeroifnull(F.sum(F.when(length > 1, length - 1))),
            )
        )

    return union_by_name(
        df.agg(
            F.array(*map(build_array_stats, MONITORED_ARRAYS[resource])).alias("lists")
        ).select(F.lit(resource.name).alias("resource_type"), F.inline("lists"))
        for resource, df in bronze.items()
    )


def field_completeness(versions: Mapping[Resource, DataFrame]) -> DataFrame:
    """Compute the monthly non-null rate of each column.

    ``vanished`` is true if the rate is less than half of the previous month's.
    """

    def count_non_nulls_by_month(resource: Resource, df: DataFrame) -> DataFrame:
        col_names = resource.attribute_names
        return (
            df.groupBy(utc_month("updated_at").alias("month"))
            .agg(
                F.count("*").alias("versions"),
                *(F.count(name).alias(name) for name in col_names),
            )
            .unpivot(["month", "versions"], col_names, "column_name", "filled")
            .withColumn("resource_type", F.lit(resource.name))
        )

    month_window = Window.partitionBy("resource_type", "column_name").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    has_halved = F.col("filled_share") < F.lag("filled_share").over(month_window) / 2
    return (
        union_by_name(
            count_non_nulls_by_month(resource, df) for resource, df in versions.items()
        )
        .select("resource_type", "month", "column_name", "versions", "filled")
        .withColumn("filled_share", F.col("filled") / F.col("versions"))
        .withColumn("vanished", (is_consecutive & has_halved).eqNullSafe(True))
    )


def recover_rescued_values(observations: DataFrame) -> DataFrame:
    """Recover units, quoted numbers and the renamed ``issuedAt`` field from rescued data."""
    rescued = F.col(RESCUED_DATA_COL)
    typed = F.col("value_numeric")
    quoted = F.col("quoted_value")
    is_numeric = quoted.rlike(_PLAIN_NUMBER)
    value_source = (
        F.when(typed.isNotNull(), "typed")
        .when(is_numeric, "rescued")
        .when(quoted.isNotNull(), "unreadable")
        .otherwise("none")
    )
    rescued_cols = {
        "unit": _rescued_text("valueQuantity.unit"),
        "quoted_value": _rescued_text("valueQuantity.value"),
        "issued_at": _rescued_text("issuedAt"),
    }
    recovered_cols = {
        "value_numeric": F.coalesce(
            typed, F.when(is_numeric, quoted.try_cast("double"))
        ),
        "value_source": value_source,
        "issued_timestamp": F.coalesce(
            "issued_timestamp", parse_instant(F.col("issued_at"))
        ),
    }
    return (
        observations.withColumn("members", parse_strict_variant(rescued))
        .withColumns(rescued_cols)
        .withColumns(recovered_cols)
        .select(*observations.columns, "value_source", "unit")
    )


def remapped_values(
    resource: Resource, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Diff two histories on the columns that have a fallback.

    Returns one row per version and changed column.
    """
    fallback_cols = dict.fromkeys(fallback.column for fallback in resource.fallbacks)
    version_keys = resource.versioning.version
    old_values = F.col("before")
    value_pairs = [
        F.struct(
            alias_columns(
                column_name=F.lit(name),
                old_value=old_values[name],
                new_value=F.col(name),
            )
        )
        for name in fallback_cols
    ]
    return (
        new_df.join(
            old_df.select(*version_keys, F.struct(*fallback_cols).alias("before")),
            version_keys,
        )
        .select(
            F.col(resource.key).alias("id"),
            START_AT_COL,
            END_AT_COL,
            F.inline(F.array(value_pairs)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .withColumn("resource_type", F.lit(resource.name))
        .select(
            "resource_type",
            "id",
            START_AT_COL,
            "column_name",
            END_AT_COL,
            "old_value",
            "new_value",
        )
    )


def unit_profile(observations: DataFrame) -> DataFrame:
    """Compute the count, share and mean value of each unit per measurement type.

    The marts store values without units, so averages are misleading for types with mixed units.
    """
    type_total = F.sum("measurements").over(Window.partitionBy("observation_name"))
    return (
        filter_measurements(recover_rescued_values(observations))
        .groupBy("observation_name", "unit")
        .agg(
            F.count("*").alias("measurements"),
            F.avg("value_numeric").alias("mean_value"),
        )
        .withColumn("share", F.col("measurements") / type_total)
    )


def _rescued_text(path: str) -> Column:
    """Return the rescued value at ``path`` if it is a JSON string."""
    return get_variant_string(F.col("members"), f'$["{path}"]')
