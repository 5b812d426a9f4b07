"""Safely render identifiers, string literals and data types as SQL."""

from pyspark.sql.types import ArrayType, DataType, StructType


def quote_identifier(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def type_sql(data_type: DataType) -> str:
    """Render ``data_type`` as DDL for a cast or column definition, with every field nullable."""
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{quote_identifier(field.name)}: {type_sql(field.dataType)}"
            for field in data_type
        )
        return f"STRUCT<{', '.join(fields)}>"
    return data_type.simpleString()
