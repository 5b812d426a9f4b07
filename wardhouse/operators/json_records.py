"""Split raw JSON pages into records without losing any text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.json_text import (
    split_json_array,
    first_character,
    is_json,
    parse_strict_variant,
)
from wardhouse.operators.rows import alias_columns

_EMPTY_PAGE_PATTERN = r"^\s*+(?:\[\s*+\]\s*+)?\z"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?|[^"{}\[\]]++|.'


def page_state(content: Column) -> Column:
    """Classify a page as ``empty`` (blank or ``[]``), ``array``, ``object`` or ``corrupt``."""
    first_char = first_character(content)
    return (
        F.when(content.rlike(_EMPTY_PAGE_PATTERN), "empty")
        .when(~is_json(content), "corrupt")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("corrupt")
    )


def split_records(pages: DataFrame) -> DataFrame:
    """Explode each page's ``content`` into one row per record.

    Adds the zero-based ``record_pos``, the JSON text ``record_text`` and the variant ``record``. A
    corrupt page or a non-object element keeps its text in a row whose ``record`` is null.
    """
    content = F.col("content")
    text = F.col("_element.text")
    value = F.col("_element.value")
    values = F.coalesce(F.try_parse_json(content).try_cast("array<variant>"), F.array())
    array_elements = F.arrays_zip(
        split_json_array(content).alias("text"), values.alias("value")
    )
    page_fallback = F.array(
        F.struct(content.alias("text"), F.lit(None).cast("variant").alias("value"))
    )
    elements = F.when(
        ~content.rlike(_EMPTY_PAGE_PATTERN), F.coalesce(array_elements, page_fallback)
    )
    # Besides single-record pages, this handles pages that cannot be parsed as one variant because
    # a record has a duplicate field name. Only that record is then treated as corrupt.
    parsed = F.coalesce(value, parse_strict_variant(text))
    is_object = F.col("_parsed").try_cast("struct<>").isNotNull()
    needs_json_encoding = ~is_object & F.schema_of_variant(value).isin("STRING", "VOID")
    return (
        pages.select("*", F.posexplode(elements).alias("record_pos", "_element"))
        .withColumn("_parsed", parsed)
        .withColumns(
            {
                "record_text": F.when(needs_json_encoding, F.to_json(value)).otherwise(
                    text
                ),
                "record": F.when(is_object, F.col("_parsed")),
            }
        )
        .drop("content", "_element", "_parsed")
    )


def recover_truncated_records(pages: DataFrame) -> DataFrame:
    """Like ``split_records``, but recover the complete records at the start of truncated arrays."""
    content = F.col("content")

    def scan_token(acc: Column, token: Column) -> Column:
        is_closing = token.isin("}", "]")
        depth = acc["depth"] + F.when(token.isin("{", "["), 1).when(
            is_closing, -1
        ).otherwise(0)
        length = acc["length"] + F.length(token)
        last_record_end = F.when(is_closing & (depth == 1), length).otherwise(
            acc["whole"]
        )
        return F.struct(
            alias_columns(depth=depth, length=length, whole=last_record_end)
        )

    initial_state = F.struct(
        alias_columns(depth=F.lit(0), length=F.lit(0), whole=F.lit(0))
    )
    final_state = F.aggregate(
        F.regexp_extract_all(content, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
    )
    truncated_df = pages.filter((first_character(content) == "[") & ~is_json(content))
    repaired_df = truncated_df.withColumn(
        "content", F.concat(F.left(content, final_state["whole"]), F.lit("]"))
    )
    return split_records(repaired_df).filter("record IS NOT NULL")
