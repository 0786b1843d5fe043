"""Run Python functions inside Spark tasks on size-limited Arrow batches.

The JVM and Python buffers each take a multiple of the batch size and are allocated off-heap. Sessions that have not
configured an Arrow batch size therefore get a smaller one than Spark's 64 MB default. This does not affect results.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources import files
from farehouse.sources.scratch import create_scratch_dir

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024

# `row_wise` functions do not benefit from large batches, so batches are halved to fit this size. Rows are never split.
ROW_WISE_BYTES = 1024 * 1024

# One list, NumPy array or Arrow array per output column.
Columns = Sequence[Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    row_wise: bool = False,
) -> DataFrame:
    """Apply `func` to each partition's batches and build a DataFrame from the columns it yields."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if row_wise:
            batches = (
                sub_batch for batch in batches for sub_batch in _split_batch(batch)
            )
        for columns in func(batch for batch in batches if batch.num_rows):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    row_wise: bool = False,
) -> DataFrame:
    """Apply `func` to each batch and build a DataFrame from the columns it returns."""
    return map_partitions(df, lambda batches: map(func, batches), schema, row_wise)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values as positional arguments and build a DataFrame from the rows it yields."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        input_rows = zip(*(column.to_pylist() for column in batch.columns))
        return list(
            zip(*(output_row for values in input_rows for output_row in func(*values)))
        )

    return map_batches(df, process_batch, schema, row_wise=True)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_execution(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > ROW_WISE_BYTES:
        yield from _split_batch(batch[: batch.num_rows // 2])
        yield from _split_batch(batch[batch.num_rows // 2 :])
    else:
        yield batch


def _prepare_arrow_execution(df: DataFrame, schema: str) -> pa.Schema:
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Distribute this package to the executors once per SparkContext, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = files.qualify_path(
        spark,
        f"{create_scratch_dir(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
