"""Read, filter and deduplicate corpus tables, avoiding shuffles of their text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.scratch import materialize
from wardhouse.sources.files import Location

MAX_BROADCAST_IDS = 2_000_000
_BYTES_PER_CORE = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning across all cores if too small to split."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    is_small = Location(spark, path).size() < cores * _BYTES_PER_CORE
    return df.repartition(cores) if is_small else df


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each task holds several batch-sized buffers off-heap, and the default batch size is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8 << 20)


def sanitize_text(col_name: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def deduplicate_by_id(df: DataFrame, ids: DataFrame, agg_expr: Column) -> DataFrame:
    """Deduplicate ``df`` by id using ``agg_expr``, an aggregate returning a full row as a struct.

    ``ids`` has a single column with the id of every row in ``df``, and may contain extra entries.
    Only ``ids`` and the rows whose id is duplicated in it are shuffled.
    """
    duplicate_ids = ids.groupBy(*ids.columns).count().filter("count > 1").drop("count")
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    deduplicated = (
        filter_by_ids(df, duplicate_ids)
        .groupBy(*ids.columns)
        .agg(agg_expr.alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        filter_by_ids(df, duplicate_ids, keep=False)
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Keep or drop the rows of ``df`` whose id appears in the single integer column of ``ids``.

    Triggers a count of ``ids``, then uses a broadcast join for up to ``MAX_BROADCAST_IDS`` ids and
    a shuffle join otherwise.
    """
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, ids.columns, "left_semi" if keep else "left_anti")
