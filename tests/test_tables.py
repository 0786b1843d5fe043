"""Test overwrites, schema evolution and upserts on Parquet tables."""

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from farehouse.plans.upsert import DuplicateKeyError, upsert, upsert_by_precedence
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import INT, STRING, columns
from farehouse.sources.tables import MonthlyTable, Table
from tests.builders import AUGUST, FEBRUARY, JANUARY, list_data_files
from tests.compare import assert_same_rows, values

SCHEMA = columns(key=STRING, value=INT, year=INT, month=INT)
EXISTING_ROWS = [
    ("a", 1, *JANUARY),
    ("b", 2, *JANUARY),
    ("b", 3, *JANUARY),
    (None, 4, *JANUARY),
    ("c", 5, *FEBRUARY),
]


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = MonthlyTable(spark, str(tmp_path / "a table"))
    table.overwrite(rows(*EXISTING_ROWS))
    return table


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    table_with_schema = Table(spark, str(tmp_path / "log"), SCHEMA)
    assert not table_with_schema.exists()
    assert (
        table_with_schema.read().schema == SCHEMA and table_with_schema.read().isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, table_with_schema.path).read()


def test_append_preserves_existing_files(spark, tmp_path, rows):
    log_table = Table(spark, str(tmp_path / "log"), SCHEMA)
    log_table.append(rows(*EXISTING_ROWS))
    files_before = list_data_files(log_table.path)
    assert log_table.append(rows(EXISTING_ROWS[0])) == 1
    assert files_before < list_data_files(log_table.path)
    assert_same_rows(log_table.read(), [*EXISTING_ROWS, EXISTING_ROWS[0]])


def test_append_does_not_commit_temporary_files_from_failed_write(
    spark, tmp_path, rows
):
    log_table = Table(spark, str(tmp_path / "log"), SCHEMA)
    rows(*EXISTING_ROWS).write.parquet(
        f"{log_table.path}/_temporary/0/task_1_0001_m_000000"
    )
    log_table.append(rows(EXISTING_ROWS[0]))
    assert_same_rows(log_table.read(), EXISTING_ROWS[:1])


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")

    df = spark.range(50_000, numPartitions=2).selectExpr(
        "int(id) AS value", "2026 AS year", "1 AS month"
    )
    assert (
        table.replace_months(df.mapInArrow(fail_first_attempt, df.schema), [JANUARY])
        == 50_000
    )
    assert table.read([JANUARY]).count() == 50_000


def test_replace_months_preserves_files_in_other_partitions(table, rows):
    february_files = list_data_files(f"{table.path}/year=2026/month=2")
    assert table.replace_months(rows(("d", 6, *JANUARY)), [JANUARY]) == 1
    assert values(table.read(), "value") == [5, 6]
    assert february_files <= list_data_files(table.path)


def test_replace_months_with_empty_input_clears_partition(table, rows):
    assert table.replace_months(rows(), [JANUARY, AUGUST]) == 0
    assert table.months() == [FEBRUARY]
    assert values(table.read(), "value") == [5]
    assert table.read([JANUARY]).isEmpty()


def test_row_outside_target_months_fails_write_and_leaves_table_unchanged(table, rows):
    with pytest.raises(SparkRuntimeException, match="2026-2 lies outside"):
        table.replace_months(rows(("d", 6, *JANUARY), ("e", 7, *FEBRUARY)), [JANUARY])
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_overwrite_drops_partitions_and_columns_missing_from_input(table):
    table.overwrite(table.read([FEBRUARY]).drop("key"))
    assert_same_rows(table.read(), [(5, *FEBRUARY)])


def test_schema_evolution_appends_columns_and_fills_missing_values_with_null(
    table, rows
):
    table.replace_months(
        rows(("d", 6, *AUGUST)).select(F.lit("x").alias("a note."), "*"), [AUGUST]
    )
    table.replace_months(rows(("e", 7, *JANUARY)), [JANUARY])
    assert table.read().columns == [*SCHEMA.names, "a note."]
    assert_same_rows(
        table.read(),
        [("d", 6, *AUGUST, "x"), ("e", 7, *JANUARY, None), ("c", 5, *FEBRUARY, None)],
    )


def test_reads_externally_written_parquet_directory(spark, tmp_path, rows):
    table = MonthlyTable(spark, str(tmp_path / "foreign"))
    rows(*EXISTING_ROWS).write.partitionBy("year", "month").parquet(table.path)
    assert (
        table.exists()
        and table.has_column("value")
        and not table.has_column("trip_key")
    )
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize(
    ("collisions", "expected"),
    [("keep_least", [1, 5, 6, 8, 9]), ("keep_all", [1, 5, 6, 7, 8, 9])],
)
def test_upsert_updates_and_inserts_idempotently(table, rows, collisions, expected):
    february_files = list_data_files(f"{table.path}/year=2026/month=2")
    batch_df = rows(
        ("b", 7, *JANUARY), ("b", 6, *JANUARY), (None, 8, *JANUARY), ("d", 9, *AUGUST)
    )
    for _ in range(2):
        upsert(table, batch_df, ["key"], collisions)
        assert values(table.read(), "value") == expected
    assert february_files <= list_data_files(table.path)


def test_upsert_rejects_duplicate_keys_in_error_mode(table, rows):
    with pytest.raises(DuplicateKeyError):
        upsert(table, rows(("d", 6, *JANUARY), ("d", 7, *JANUARY)), ["key"], "error")
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_empty_upsert_rewrites_no_files(table, rows):
    files_before = list_data_files(table.path)
    upsert(table, rows(), ["key"])
    assert list_data_files(table.path) == files_before


def test_upsert_does_not_rewrite_insert_only_partitions(table, rows):
    february_files = list_data_files(f"{table.path}/year=2026/month=2")
    upsert(table, rows(("a", 6, *JANUARY), ("d", 7, *FEBRUARY)), ["key"])
    assert values(table.read(), "value") == [2, 3, 4, 5, 6, 7]
    assert february_files < list_data_files(table.path)


def test_existing_row_is_replaced_only_by_higher_precedence_version(table, rows):
    batch_df = rows(("a", 0, *JANUARY), ("c", 6, *FEBRUARY), ("d", 7, *AUGUST))
    upsert_by_precedence(table, batch_df, ["key"], ["value"])
    assert values(table.read(), "value") == [0, 2, 3, 4, 5, 7]

    files_before = list_data_files(table.path)
    upsert_by_precedence(table, batch_df, ["key"], ["value"])
    assert list_data_files(table.path) == files_before
