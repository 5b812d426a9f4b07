"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.files import Location, ManagedFolder

_SCOPE: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path nobody has used yet, under the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to the checkpoint directory.

    The files are kept until ``release`` is called or the enclosing ``scratch_scope`` exits.
    """
    spark = rows.sparkSession
    folder = _register_in_scope(
        ManagedFolder(Location(spark, _get_checkpoint_dir(spark)), label)
    )
    rows.write.parquet(folder.path, compression=compression)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _FOLDERS[materialized] = folder
    return materialized


def materialize_result(
    compute: Callable[[], DataFrame], label: str, compression: str | None = None
) -> DataFrame:
    """Materialize the result of ``compute()`` and delete any intermediates it materialized."""
    with scratch_scope() as folders:
        materialized = materialize(compute(), label, compression)
        folders.remove(_FOLDERS[materialized])
    _register_in_scope(_FOLDERS[materialized])
    return materialized


def release(materialized: DataFrame) -> None:
    """Delete the files backing a result of ``materialize``. It must not be read afterwards."""
    _FOLDERS.pop(materialized).discard()


@contextmanager
def scratch_scope() -> Iterator[list[ManagedFolder]]:
    """Delete everything materialized inside this block on exit."""
    folders: list[ManagedFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield folders
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block to avoid recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _register_in_scope(folder: ManagedFolder) -> ManagedFolder:
    if (folders := _SCOPE.get()) is not None:
        folders.append(folder)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="wardhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
