"""Infer, evolve and describe the nested schemas of JSON records.

Inference reads every record. Spark reduces them to the distinct variant types at each path, and
only that list, which is the size of the schema, is collected to the driver.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from wardhouse.functions.json_text import replace_float_literals
from wardhouse.functions.variant_sql import (
    ACCEPTED_VARIANT_TYPES,
    children_sql,
    variant_type_sql,
)

# Nesting levels expanded in one pass over the records. Deeper levels need additional passes.
LEVELS_PER_PASS = 8
# More (path, type) pairs than this means that field names hold data. No table can be that wide.
MAX_SHAPE_ENTRIES = 200_000


@dataclass
class Shape:
    """A schema tree node: the non-null variant types observed at a path, and its child nodes.

    Array elements are stored under the key ``None``.
    """

    kinds: set[str] = field(default_factory=set)
    below: dict[str | None, "Shape"] = field(default_factory=lambda: defaultdict(Shape))

    def note(self, path: Sequence[str | None], variant_type: str) -> None:
        """Record that a value of ``variant_type`` was observed at ``path``."""
        if path:
            self.below[path[0]].note(path[1:], variant_type)
        elif variant_type != "VOID":
            self.kinds.add(variant_type)

    def data_type(self, known: DataType | None = None) -> DataType:
        """Return the inferred Spark type, or the ``known`` type extended with any new fields.

        Known fields keep their types, so a record with a mismatched type for a field does not hide
        nested fields observed in other records.
        """
        base_type = self._plain_type() if known is None else known
        if isinstance(base_type, ArrayType):
            return ArrayType(self.below[None].data_type(known and known.elementType))
        if not isinstance(base_type, StructType):
            return base_type
        field_types = {
            struct_field.name: struct_field.dataType for struct_field in base_type
        }
        field_names = [*field_types, *sorted(self.below.keys() - {None, *field_types})]
        return StructType(
            [
                StructField(name, self.below[name].data_type(field_types.get(name)))
                for name in field_names
            ]
        )

    def _plain_type(self) -> DataType:
        """Infer this node's type, falling back to string for all-null values or mixed types.

        Strings are never inferred as timestamps or numbers.
        """
        if self.kinds == {"OBJECT"}:
            return StructType()
        if self.kinds == {"ARRAY"}:
            return ArrayType(StringType())
        for scalar_type, pattern in ACCEPTED_VARIANT_TYPES.items():
            if self.kinds and all(
                re.match(pattern, variant_type) for variant_type in self.kinds
            ):
                return scalar_type
        return StringType()


def infer_record_shapes(
    records: DataFrame, group: Column, max_sightings: int = MAX_SHAPE_ENTRIES
) -> dict[str, Shape]:
    """Infer a ``Shape`` for each ``group`` of records in the output of ``split_records``.

    Raises ``ValueError`` instead of truncating the schema if there are too many distinct paths.
    """
    shapes: dict[str, Shape] = defaultdict(Shape)
    text = F.col("record_text")
    # A variant cannot distinguish a long integer from the same digits followed by ".0".
    reparsed_record = F.when(
        text.rlike(r"\.0(?<=[0-9]{19}\.0)"),
        F.try_parse_json(replace_float_literals(text, "0.5")),
    )
    valid_record_array = F.when(
        F.isnotnull("record"), F.array(F.coalesce(reparsed_record, "record"))
    )
    pending_df = records.select(
        group.alias("group"),
        F.array().cast("array<string>").alias("steps"),
        F.explode(valid_record_array).alias("record"),
    )
    while True:
        nodes_df = pending_df.select(
            "group", F.inline(F.expr(_nodes_sql("record", [])))
        )
        distinct_df = nodes_df.withColumn("record", F.isnotnull("record")).distinct()
        entries = distinct_df.take(max_sightings + 1)
        if len(entries) > max_sightings:
            raise ValueError(
                f"The records have over {max_sightings} different paths, as objects keyed by ids "
                "do. Load them against a fixed schema, which rescues such objects whole."
            )
        for entry in entries:
            shapes[entry.group].note(entry.steps, entry.kind)
        if not any(entry.record for entry in entries):
            return shapes
        pending_df = nodes_df.filter("record IS NOT NULL")


def merge_types(known: DataType, addition: DataType) -> DataType:
    """Recursively extend ``known`` with the fields that exist only in ``addition``."""
    if isinstance(known, ArrayType) and isinstance(addition, ArrayType):
        return ArrayType(merge_types(known.elementType, addition.elementType))
    if not (isinstance(known, StructType) and isinstance(addition, StructType)):
        return known
    field_types = {struct_field.name: struct_field.dataType for struct_field in known}
    for struct_field in addition:
        field_types[struct_field.name] = merge_types(
            field_types.get(struct_field.name, struct_field.dataType),
            struct_field.dataType,
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def apply_hints(schema: StructType, hints: StructType) -> StructType:
    """Return ``schema`` with each hinted top-level field added or replaced entirely."""
    return StructType(
        list(
            {
                struct_field.name: struct_field for struct_field in [*schema, *hints]
            }.values()
        )
    )


def describe_schemas(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    hints: StructType,
    group: str,
) -> DataFrame:
    """Return one row per path in each schema, with its type and whether a schema hint set it."""
    rows = [
        {
            group: name,
            "path": path,
            "data_type": data_type,
            "hinted": struct_field.name in hints.names,
        }
        for name, schema in schemas.items()
        for struct_field in schema
        for path, data_type in schema_paths(struct_field.dataType, struct_field.name)
    ]
    column_types = {
        group: "string",
        "path": "string",
        "data_type": "string",
        "hinted": "bool",
    }
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(column_types)))


def schema_paths(data_type: DataType, path: str) -> Iterator[tuple[str, str]]:
    """Yield ``path`` and all nested paths with their type names. Array elements append ``[]``."""
    if isinstance(data_type, StructType):
        yield path, "struct"
        for struct_field in data_type:
            yield from schema_paths(
                struct_field.dataType, f"{path}.{struct_field.name}"
            )
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from schema_paths(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString().partition("(")[0]


def _nodes_sql(value: str, path_keys: list[str]) -> str:
    """Build SQL for the path (``steps``) and type (``kind``) of ``value`` and its descendants.

    Values at the last level of a pass are returned unexpanded in ``record`` for the next pass.
    """
    is_last_level = len(path_keys) == LEVELS_PER_PASS
    node_sql = (
        f"array(named_struct('steps', concat(steps, array({', '.join(path_keys)})), "
        f"'kind', {variant_type_sql(value)}, 'record', {value if is_last_level else 'NULL::VARIANT'}))"
    )
    if is_last_level:
        return node_sql
    child = f"child{len(path_keys)}"
    descendants_sql = _nodes_sql(f"{child}.value", [*path_keys, f"{child}.key"])
    return f"concat({node_sql}, flatten(transform({children_sql(value)}, {child} -> {descendants_sql})))"
