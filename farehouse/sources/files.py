"""Parquet write options and file system operations that the DataFrame API lacks.

The operations use the Hadoop FileSystem API, so they access the same storage with the same credentials as Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import SparkSession

# Spark reads every file in a table except those whose names start with an underscore or a dot.
DATA_FILE_GLOB = "[!_.]*"

PARQUET_OPTIONS = {
    # Hex keys dominate silver and fact table size. Snappy cannot compress them; zstd level 1 halves them.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Trips compress so well that a default-size row group holds millions of rows, all read by a single task.
    "parquet.block.row.count.limit": "200000",
    # Hash keys are nearly unique and span their full range in every page, so dictionary encoding and
    # min/max statistics only add overhead.
    **{
        f"parquet.enable.dictionary#{name}": "false" for name in ("trip_key", "trip_id")
    },
    # Min/max statistics on source_file would cost two comparisons of a long path per row.
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in ("trip_key", "trip_id", "source_file")
    },
    # Size statistics histograms are updated for every value, but Spark never reads them.
    "parquet.size.statistics.enabled": "false",
}


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, which resolves the same way in every session."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, directory: str, pattern: str) -> Iterator[str]:
    """Lazily list a directory, yielding the entry names that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if fnmatchcase(name := entries.next().getPath().getName(), pattern):
                yield name


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directory if needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a temporary path and rename it, so that a crash cannot leave it truncated."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    (fs, source), (_, target) = get_fs_and_path(spark, temp_path), get_fs_and_path(
        spark, path
    )
    if not fs.rename(source, target):
        # On HDFS, renaming over an existing file requires the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source, target, options
        )
