"""Scratch storage for intermediate results that a job reads more than once.

Results are written to the shared folder configured by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendmart.sources.files import create_temporary_folder, delete_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Writer options for strings that repeat far apart, such as campaign names in daily rows. Parquet
# falls back to plain encoding if the dictionary fills up or the first page has too few repeats.
LARGE_DICTIONARY_OPTIONS = {
    "parquet.dictionary.page.size": 32 * 1024 * 1024,
    "parquet.page.size": 16 * 1024 * 1024,
    "parquet.page.row.count.limit": 500_000,
}

# Folders of the tables materialized in the innermost active scope.
_SCOPE: ContextVar[list[str]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return create_temporary_folder(
        spark, get_shared_folder(spark), f"spendmart-{label}"
    )


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, int | str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint. It also enables column pruning and gives Spark
    accurate size statistics, so the table is broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    _SCOPE.get([]).append(folder)
    rows.write.options(**(options or {})).parquet(f"{folder}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context when it exits, rather than at application exit."""
    folders: list[str] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            delete_temporary_folder(spark, folder)


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    outer_folders = _SCOPE.get([])
    with scratch_scope(spark):
        result = materialize(job(), label)
        outer_folders.append(_SCOPE.get().pop())
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
