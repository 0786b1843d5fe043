"""Test Bloom filters and their use in upsert_by_precedence to avoid shuffling rows without key conflicts."""

from farehouse.operators.sieve import BloomFilter
from farehouse.plans.upsert import upsert_by_precedence
from farehouse.sources.scratch import temporary_tables
from farehouse.sources.tables import MonthlyTable
from tests.compare import assert_same_rows, values
from tests.traffic import NUM_TRIPS, make_padded_trips, shuffles_few_trips


def test_bloom_filter_matches_null_keys_and_different_integer_widths(spark):
    df = spark.range(100).selectExpr("int(nullif(id, 0)) AS `the key`")
    with temporary_tables(spark, "sieve") as store:
        bloom_filter = BloomFilter.of_keys(
            spark.range(3).selectExpr("nullif(id, 0) AS `the key`"), store
        )
        assert values(bloom_filter.caught(df), "the key") == [None, 1, 2]
        assert values(bloom_filter.passed(df), "the key") == list(range(3, 100))


def test_upsert_by_precedence_shuffles_only_conflicting_rows(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.overwrite(make_padded_trips(spark).selectExpr("*", "2 AS rank"))
    batch_df = make_padded_trips(spark, NUM_TRIPS - 20).selectExpr(
        "*", "if(vendorid % 2 = 0, 1, 3) AS rank"
    )
    with shuffles_few_trips(spark):
        upsert_by_precedence(table, batch_df, ["vendorid"], ["rank"])
    assert_same_rows(
        table.read().groupBy("rank").count(),
        [(1, NUM_TRIPS // 2), (2, NUM_TRIPS - 10), (3, NUM_TRIPS // 2 - 10)],
    )
