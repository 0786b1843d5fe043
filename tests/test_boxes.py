"""Test cluster totals computed from bounding boxes against brute-force per-point assignment."""

import numpy as np
import pytest

from farehouse.operators.boxes import cluster_totals, pack_into_boxes
from tests.brute_force import assign_clusters


def test_cluster_totals_match_per_point_assignment_including_ties(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.lognormal(0, 1, (20_000, 2)), rng.integers(0, 4, (10_000, 2))]
    )
    models = [np.array([[0.0, 1], [2, 1], [2, 3]]), points[:7], points[:1]]
    previous_models = [centers + 0.25 for centers in models]
    boxes_df = pack_into_boxes(
        spark.createDataFrame(points.tolist(), "x double, y double")
    )
    totals = {
        (row.model, row.number): row
        for row in cluster_totals(boxes_df, models, previous_models).collect()
    }

    assert boxes_df.count() < len(points) / 500 and len(totals) == 11
    for (model, cluster), row in totals.items():
        members = points[assign_clusters(points, models[model]) == cluster]
        assert (row.size, row.moved) == (
            len(members),
            np.sum(assign_clusters(members, previous_models[model]) != cluster),
        )
        assert row.mean == pytest.approx(members.mean(axis=0))
        assert row.distances == pytest.approx(
            np.square(members - models[model][cluster]).sum()
        )
