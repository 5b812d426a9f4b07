"""Helpers for building small test DataFrames and inspecting physical plans."""

import random
import re
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def create_embeddings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def random_concatenations(
    parts: Sequence[str], count: int, max_parts: int, seed: int = 1
) -> list[str]:
    """Generate random concatenations of ``parts`` to test how adjacent matches interact."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
    return re.findall(pattern, df._jdf.queryExecution().executedPlan().toString())


def query_duckdb(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return sorted(connection.execute(sql).fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))
