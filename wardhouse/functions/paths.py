"""Paths into nested records, written like ``name[0].given[0]``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_FIRST_ELEMENT = "[0]"


def extract_path(path: str) -> Column:
    """Return the value at ``path``, or null if an array is empty or a parent field is null."""
    root, *segments = _steps(path)
    value = F.col(root)
    for segment in segments:
        value = (
            F.get(value, 0) if segment == _FIRST_ELEMENT else value.getField(segment)
        )
    return value


def path_schema(path: str, leaf_type: DataType) -> StructType:
    """Build the minimal schema in which ``path`` resolves to a value of ``leaf_type``."""
    schema = leaf_type
    for segment in reversed(_steps(path)):
        schema = (
            ArrayType(schema)
            if segment == _FIRST_ELEMENT
            else StructType([StructField(segment, schema)])
        )
    return schema


def _steps(path: str) -> list[str]:
    return re.findall(r"\[0\]|[^.\[]+", path)
