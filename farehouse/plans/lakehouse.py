"""Lakehouse layout: the tables and their paths under the root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.operators.modeling import BOROUGH_ORDER
from farehouse.sources import schemas
from farehouse.sources.landing import LandingZone
from farehouse.sources.scratch import create_scratch_dir
from farehouse.sources.tables import DailyTable, MonthlyTable, Table


class Lakehouse:
    """Table handles for one lakehouse. All state is in storage, so any session can resume another's work.

    `borough_order` sets the display order of the city's boroughs in charts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        borough_order: Sequence[str] = BOROUGH_ORDER,
    ):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.borough_order = borough_order
        self.landing = LandingZone(spark, f"{root}/landing")
        self.corrections = LandingZone(spark, f"{root}/corrections")

        self.bronze = MonthlyTable(spark, f"{root}/bronze/trips", schemas.BRONZE)
        self.silver = MonthlyTable(spark, f"{root}/silver/trips", schemas.SILVER)
        self.quarantine = MonthlyTable(
            spark, f"{root}/quarantine/trips", schemas.QUARANTINE
        )
        self.fact = MonthlyTable(spark, f"{root}/gold/fact_trips", schemas.FACT)

        self.dim_date = Table(spark, f"{root}/gold/dim_date")
        self.dim_location = Table(spark, f"{root}/gold/dim_location")
        self.dim_payment_type = Table(spark, f"{root}/gold/dim_payment_type")
        self.holidays = Table(spark, f"{root}/gold/holidays")
        self.daily_mart = Table(spark, f"{root}/gold/daily_trip_metrics")
        self.silver_daily_metrics = Table(spark, f"{root}/gold/silver_daily_metrics")
        self.dashboard_summary = Table(spark, f"{root}/gold/dashboard_summary")

        self.trip_sketches = MonthlyTable(spark, f"{root}/analytics/trip_sketches")
        self.trip_clusters = Table(
            spark, f"{root}/analytics/trip_clusters", schemas.TRIP_CLUSTERS
        )
        self.segment_model = Table(spark, f"{root}/analytics/segment_model")

        self.distinct_trips = MonthlyTable(
            spark, f"{root}/live/distinct_trips", schemas.BRONZE
        )
        self.live_fact = DailyTable(spark, f"{root}/live/fact_trips")
        self.live_daily_metrics = MonthlyTable(spark, f"{root}/live/daily_metrics")
        self.live_borough_demand = MonthlyTable(spark, f"{root}/live/borough_demand")
        self.live_vendor_alerts = MonthlyTable(spark, f"{root}/live/vendor_alerts")

        self.run_log = Table(spark, f"{root}/operations/run_log", schemas.RUN_LOG)
        self.test_summaries = MonthlyTable(
            spark, f"{root}/operations/test_summaries", schemas.TEST_SUMMARIES
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, temporary lakehouse that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark, "lake"))

    @property
    def layers(self) -> dict[str, MonthlyTable]:
        """The trip-level tables, ordered from upstream to downstream."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "quarantine": self.quarantine,
            "fact": self.fact,
        }

    @property
    def dimensions(self) -> dict[str, Table]:
        return {
            "dim_date": self.dim_date,
            "dim_location": self.dim_location,
            "dim_payment_type": self.dim_payment_type,
        }

    @property
    def models(self) -> dict[str, Table]:
        """The tables of the star schema."""
        return {
            "fact_trips": self.fact,
            **self.dimensions,
            "daily_trip_metrics": self.daily_mart,
        }
