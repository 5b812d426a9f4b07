"""SQL expression builders for traversing a variant according to a schema."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StructType,
)

from wardhouse.functions.sql_text import quote_literal, quote_identifier, type_sql

# Variant types accepted by each scalar column type. A plain cast would also coerce "7" or "yes".
# Variants store integers wider than 64 bits as decimals with precision >= 19 and scale 0.
ACCEPTED_VARIANT_TYPES = {
    BooleanType(): "^BOOLEAN",
    LongType(): "^BIGINT",
    DecimalType(38, 0): "^(BIGINT|DECIMAL[(](19|[23][0-9]),0[)])",
    DoubleType(): "^(BIGINT|DECIMAL|DOUBLE)",
}


def member_sql(expr: str, name: str, data_type: DataType) -> str:
    """Build SQL to extract a field by exact name as ``data_type``; null for non-objects."""
    return f"try_cast({expr} AS STRUCT<{quote_identifier(name)}: {type_sql(data_type)}>).{quote_identifier(name)}"


def members_sql(expr: str) -> str:
    """Build SQL to list an object's fields as ``key``/``value`` entries; null for non-objects."""
    return f"map_entries(try_cast({expr} AS MAP<STRING, VARIANT>))"


def elements_sql(expr: str) -> str:
    """Build SQL to list an array's elements as variants; null for non-arrays."""
    return f"try_cast({expr} AS ARRAY<VARIANT>)"


def children_sql(expr: str) -> str:
    """Build SQL to list children as ``key``/``value`` entries. Array elements have a null key."""
    to_entry_sql = "element -> named_struct('key', NULL::STRING, 'value', element)"
    return f"coalesce({members_sql(expr)}, transform({elements_sql(expr)}, {to_entry_sql}), array())"


def variant_type_sql(expr: str) -> str:
    """Build SQL for a variant's top-level type: ``OBJECT``, ``ARRAY`` or the scalar type name."""
    return (
        f"CASE WHEN {matches_type_sql(expr, StructType())} THEN 'OBJECT' "
        f"WHEN {matches_type_sql(expr, ArrayType(StructType()))} THEN 'ARRAY' "
        f"ELSE schema_of_variant({expr}) END"
    )


def matches_type_sql(expr: str, expected_type: DataType) -> str:
    """Build SQL to check that the top-level JSON type of ``expr`` matches ``expected_type``."""
    if isinstance(expected_type, StructType):
        return f"(try_cast({expr} AS STRUCT< >) IS NOT NULL)"
    if isinstance(expected_type, ArrayType):
        return f"(try_cast({expr} AS ARRAY<STRUCT< >>) IS NOT NULL)"
    type_pattern = ACCEPTED_VARIANT_TYPES.get(expected_type)
    if type_pattern is None:
        raise ValueError(
            f"JSON has no {expected_type.simpleString()} values; use a string field."
        )
    return f"(schema_of_variant({expr}) RLIKE '{type_pattern}')"


def case_by_name_sql(name: str, cases: Mapping[str, str], otherwise: str) -> str:
    """Build a CASE expression that selects from ``cases`` by exact match on ``name``."""
    branches = " ".join(
        f"WHEN {quote_literal(key)} THEN {sql}" for key, sql in cases.items()
    )
    return f"CASE {name} {branches} ELSE {otherwise} END" if cases else otherwise
