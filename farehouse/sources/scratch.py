"""Scratch space on storage that is shared by all executors and survives executor loss.

Each scratch directory is newly created under `spark.checkpoint.dir`. Only those directories are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame to a scratch table and returns a DataFrame that reads from it.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, use a temp directory in local mode and raise otherwise."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="farehouse-")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/farehouse-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory that is deleted on context exit, for repeated work in long-running jobs."""
    path = create_scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage. The result survives executor loss, is unaffected by later changes to the
    inputs, and has a measurable size.
    """
    return _materialize(create_scratch_dir(rows.sparkSession, purpose), rows)


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted on context exit."""
    with temporary_folder(spark, purpose) as scratch_dir:
        yield lambda rows: _materialize(scratch_dir, rows)


def _materialize(scratch_dir: str, rows: DataFrame) -> DataFrame:
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows.write.options(**files.PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
