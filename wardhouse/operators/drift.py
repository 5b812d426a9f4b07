"""Cast JSON records to a fixed schema and capture schema drift as rescued data.

String fields accept any value as text, doubles accept any number, and explicit nulls are always
valid. Any other type mismatch becomes null. Mismatched and unknown fields are rescued under their
dotted path. For drift inside arrays, the entire outermost array is rescued, and the typed column
still retains the conforming values.

Checks are generated from the schema and run on variants in the JVM. They are built as SQL strings
because a wide schema needs thousands of nodes and each ``Column`` call is a JVM round trip.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wardhouse.functions.json_text import (
    quote_json_string,
    restore_numbers,
    preserve_number_precision,
)
from wardhouse.functions.sql_text import quote_identifier, type_sql
from wardhouse.functions.variant_sql import (
    case_by_name_sql,
    elements_sql,
    matches_type_sql,
    member_sql,
    members_sql,
)
from wardhouse.operators.rows import alias_columns

RESCUED_DATA_COL = "_rescued_data"
CORRUPT = "_corrupt"


def rescue_drift(
    records: DataFrame, schema: StructType, reserved: Collection[str] = ()
) -> DataFrame:
    """Convert the output of ``split_records`` to the schema's columns plus ``_rescued_data``.

    ``_rescued_data`` is a JSON object keyed by path, or null if the record matches the schema.
    Column names that collide with an existing or ``reserved`` name (case-insensitively) are
    suffixed with underscores.
    """
    passthrough_cols = [
        name for name in records.columns if name not in ("record", "record_text")
    ]
    field_exprs = _typed_fields_sql(
        "record", schema, {*passthrough_cols, *reserved, RESCUED_DATA_COL}, depth=0
    )
    return records.withColumn("_misfits", rescued_values(schema)).select(
        *(F.expr(sql).alias(name) for name, sql in field_exprs.items()),
        *passthrough_cols,
        _rescued_json(F.col("_misfits")).alias(RESCUED_DATA_COL),
    )


def column_type(expected_type: DataType, reserved: Collection[str] = ()) -> DataType:
    """Return the type that ``rescue_drift`` uses to store values of ``expected_type``."""
    if isinstance(expected_type, ArrayType):
        return ArrayType(column_type(expected_type.elementType))
    if not isinstance(expected_type, StructType):
        return expected_type
    fields = [
        StructField(name, column_type(field.dataType))
        for name, field in _fields_by_column_name(expected_type, reserved).items()
    ]
    # Parquet cannot store a struct without fields.
    return StructType(fields) if fields else StringType()


def rescued_values(schema: StructType) -> Column:
    """Return the ``path``, ``reason`` and ``raw_value`` of each schema mismatch in a row.

    Expects the output of ``split_records``. The reason is ``unknown``, ``mismatch``, ``in_array``
    or ``corrupt``.
    """
    text = F.col("record_text")

    def get_member(parent: Column, name: Column) -> Column:
        return F.from_json(parent, "map<string,string>")[name]

    def to_rescued_value(mismatch: Column) -> Column:
        # Variants lose key order and number formatting, so extract the value from the raw text.
        source_json = F.aggregate(
            mismatch["steps"],
            preserve_number_precision(text),
            get_member,
            restore_numbers,
        )
        is_string_or_null = F.schema_of_variant(mismatch["value"]).isin(
            "STRING", "VOID"
        )
        raw = F.when(is_string_or_null, F.to_json(mismatch["value"])).otherwise(
            source_json
        )
        path = F.array_join(mismatch["steps"], ".")
        return F.struct(
            alias_columns(path=path, reason=mismatch["reason"], raw_value=raw)
        )

    corrupt = F.struct(
        alias_columns(path=F.lit(CORRUPT), reason=F.lit("corrupt"), raw_value=text)
    )
    mismatches = F.transform(
        F.expr(_mismatches_sql("record", schema, [])), to_rescued_value
    )
    return F.when(F.isnull("record"), F.array(corrupt)).otherwise(mismatches)


def rescued_paths(rescued_col: Column | str = RESCUED_DATA_COL) -> Column:
    """Return the sorted, comma-separated keys of rescued data, or null if nothing was rescued."""
    return F.array_join(F.sort_array(F.json_object_keys(rescued_col)), ",")


def _rescued_json(mismatches: Column) -> Column:
    def to_json_member(mismatch: Column) -> Column:
        raw = mismatch["raw_value"]
        value = F.when(
            mismatch["reason"] == "corrupt", quote_json_string(raw)
        ).otherwise(raw)
        return F.concat(quote_json_string(mismatch["path"]), F.lit(":"), value)

    members = F.array_join(F.transform(mismatches, to_json_member), ",")
    return F.when(F.size(mismatches) > 0, F.concat(F.lit("{"), members, F.lit("}")))


def _typed_fields_sql(
    value: str, schema: StructType, reserved: Collection[str], depth: int
) -> dict[str, str]:
    def cast_field(field: StructField) -> str:
        if _can_cast_natively(field.dataType):
            return member_sql(value, field.name, field.dataType)
        return _cast_sql(
            member_sql(value, field.name, VariantType()), field.dataType, depth + 1
        )

    return {
        name: cast_field(field)
        for name, field in _fields_by_column_name(schema, reserved).items()
    }


def _fields_by_column_name(
    schema: StructType, reserved: Collection[str]
) -> dict[str, StructField]:
    """Assign each field a unique column name.

    JSON keys may be empty or differ only by case, but column names may not.
    """
    used_names = {"", *(name.lower() for name in reserved)}
    fields = {}
    for field in schema:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields[name] = field
    return fields


def _cast_sql(value: str, expected_type: DataType, depth: int) -> str:
    """Build SQL that casts the variant ``value`` to ``expected_type``, nulling out mismatches."""
    if isinstance(expected_type, ArrayType):
        item = f"item{depth}"
        item_cast = _cast_sql(item, expected_type.elementType, depth + 1)
        return f"transform({elements_sql(value)}, {item} -> {item_cast})"
    if not isinstance(expected_type, StructType):
        cast_expr = f"try_cast({value} AS {type_sql(expected_type)})"
    elif expected_type.fields:
        fields = _typed_fields_sql(value, expected_type, (), depth)
        cast_expr = f"struct({', '.join(f'{sql} AS {quote_identifier(name)}' for name, sql in fields.items())})"
    else:
        cast_expr = "'{}'"
    return f"IF({matches_type_sql(value, expected_type)}, {cast_expr}, NULL)"


def _can_cast_natively(expected_type: DataType) -> bool:
    """Check whether Spark's cast suffices: all leaves are strings and no field needs renaming."""
    if isinstance(expected_type, ArrayType):
        return _can_cast_natively(expected_type.elementType)
    if isinstance(expected_type, StructType):
        usable_names = {name.lower() for name in expected_type.names if name}
        return 0 < len(usable_names) == len(expected_type) and all(
            _can_cast_natively(field.dataType) for field in expected_type
        )
    return isinstance(expected_type, StringType)


def _mismatches_sql(value: str, schema: StructType, path: list[str]) -> str:
    """Build SQL that lists the schema mismatches of an object not nested in an array.

    The expression evaluates to null for non-object values.
    """
    member = f"member{len(path)}"
    child = f"{member}.value"
    child_path = [*path, f"{member}.key"]

    def build_mismatch(reason: str) -> str:
        return (
            f"array(named_struct('steps', array({', '.join(child_path)}), "
            f"'reason', '{reason}', 'value', {child}))"
        )

    def build_check(expected_type: DataType) -> str:
        if isinstance(expected_type, StringType):
            return "array()"
        if isinstance(expected_type, StructType):
            nested_mismatches = _mismatches_sql(child, expected_type, child_path)
        elif isinstance(expected_type, ArrayType):
            has_drift = _has_drift_sql(child, expected_type, len(child_path))
            nested_mismatches = (
                f"IF({has_drift}, {build_mismatch('in_array')}, array())"
            )
        else:
            nested_mismatches = "array()"
        return (
            f"CASE WHEN {matches_type_sql(child, expected_type)} THEN {nested_mismatches} "
            f"WHEN is_variant_null({child}) THEN array() ELSE {build_mismatch('mismatch')} END"
        )

    checks = {field.name: build_check(field.dataType) for field in schema}
    member_check = case_by_name_sql(f"{member}.key", checks, build_mismatch("unknown"))
    return f"flatten(transform({members_sql(value)}, {member} -> {member_check}))"


def _has_drift_sql(value: str, expected_type: DataType, depth: int) -> str:
    """Build SQL that recursively checks ``value`` for unknown fields or type mismatches."""
    if isinstance(expected_type, StringType):
        return "false"
    element = f"part{depth}"
    if isinstance(expected_type, ArrayType):
        check = _has_drift_sql(element, expected_type.elementType, depth + 1)
        has_drift = f"exists({elements_sql(value)}, {element} -> {check})"
    elif isinstance(expected_type, StructType):
        checks = {
            f.name: _has_drift_sql(f"{element}.value", f.dataType, depth + 1)
            for f in expected_type
        }
        check = case_by_name_sql(f"{element}.key", checks, "true")
        has_drift = f"exists({members_sql(value)}, {element} -> {check})"
    else:
        has_drift = f"IF({matches_type_sql(value, expected_type)}, false, NULL)"
    return f"coalesce({has_drift}, NOT is_variant_null({value}))"
