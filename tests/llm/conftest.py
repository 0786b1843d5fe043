"""Fixtures for the corpus operators."""

import pytest

from farehouse.llm import skew


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch, without_automatic_broadcasts):
    """Force the query plans used for a large corpus: salted shuffle joins and no partition coalescing."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
