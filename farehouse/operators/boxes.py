"""Group points into bounding boxes to prune k-means distance computations (Kanungo et al., 2002).

A box that lies entirely within one cluster contributes its precomputed aggregates. Only boxes that cross a cluster
boundary are evaluated point by point, so the totals match those of assigning every point individually.

Executor-side code is defined in nested functions so that executors do not need the library installed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs

POINTS_PER_BOX = 96

# Limit the points packed per batch and the boxes stored per row to bound task memory.
POINT_BATCH_SIZE = 2_000_000
BOXES_PER_ROW = 16
ROW_BATCH_SIZE = 512

# Margin for rounding error: a box is assigned as a whole only if it clears every cluster boundary by more than this.
DISTANCE_EPSILON = 1e-9


def pack_into_boxes(points: DataFrame) -> DataFrame:
    """Recursively split each partition's points into boxes at the median of the widest axis, without a shuffle.

    `summaries` holds each box's size, sum of squared errors, mean and bounds, and `members` its points, as doubles.
    """

    def split_at_median(members: np.ndarray) -> Iterator[np.ndarray]:
        if members.shape[1] <= POINTS_PER_BOX:
            yield members
            return
        mid = members.shape[1] // 2
        order = members[
            (members.max(axis=1) - members.min(axis=1)).argmax()
        ].argpartition(mid)
        yield from split_at_median(members.take(order[:mid], axis=1))
        yield from split_at_median(members.take(order[mid:], axis=1))

    def build_box_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
        boxes = list(split_at_median(np.hstack(chunks)))
        members = np.hstack(boxes)
        sizes = np.array([box.shape[1] for box in boxes])
        starts = np.cumsum(sizes) - sizes
        means = np.add.reduceat(members, starts, axis=1) / sizes
        sse = np.add.reduceat(
            np.square(members - means.repeat(sizes, axis=1)).sum(axis=0), starts
        )
        bounds = (
            ufunc.reduceat(members, starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        splits = np.arange(BOXES_PER_ROW, len(boxes), BOXES_PER_ROW)
        columns = np.split(np.vstack([sizes, sse, means, *bounds]).T, splits), np.split(
            members.T, starts[splits]
        )
        return pa.record_batch(
            [[row.tobytes() for row in column] for column in columns],
            ["summaries", "members"],
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_count = [], 0
        for batch in batches:
            chunks.append(np.array([column.to_numpy() for column in batch.columns]))
            buffered_count += batch.num_rows
            if buffered_count >= POINT_BATCH_SIZE:
                yield build_box_batch(chunks)
                chunks, buffered_count = [], 0
        if buffered_count:
            yield build_box_batch(chunks)

    return points.mapInArrow(pack_partition, "summaries binary, members binary")


def cluster_totals(
    boxes: DataFrame, models: Sequence[np.ndarray], previous: Sequence[np.ndarray]
) -> DataFrame:
    """Compute `size`, `mean` and the sum of squared `distances` for each `model` and cluster `number`.

    `moved` counts points that had a different cluster under the `previous` centers. Ties go to the lower index.
    """
    num_dims = models[0].shape[1]
    sum_columns = [f"sum{axis}" for axis in range(num_dims)]
    names = ["model", "number", "size", "distances", "moved", *sum_columns]

    def find_nearest_centers(
        points: np.ndarray, centers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = np.zeros(points.shape[1], np.intp)
        min_distances = np.full(points.shape[1], np.inf)
        for label, center in enumerate(centers):
            distances = sum(
                np.square(axis - coord) for axis, coord in zip(points, center)
            )
            np.putmask(labels, distances < min_distances, label)
            np.minimum(min_distances, distances, out=min_distances)
        return labels, min_distances

    def assign_boxes(
        midpoints: np.ndarray, radii: np.ndarray, centers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the center nearest each box's midpoint, and whether the box may cross a cluster boundary."""
        labels, min_distances = find_nearest_centers(midpoints, centers)
        candidate_counts = np.zeros(len(labels), np.intp)
        for center in centers:
            distances = sum(
                np.square(axis - coord) for axis, coord in zip(midpoints, center)
            )
            margin = sum(
                radius * gaps.take(labels)
                for radius, gaps in zip(radii, 2 * np.abs(centers - center).T)
            )
            candidate_counts += (
                distances - min_distances
                <= margin + DISTANCE_EPSILON * (1 + distances + margin)
            )
        return labels, candidate_counts > 1

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        summaries, members = (
            np.frombuffer(b"".join(column.to_pylist())) for column in batch.columns
        )
        summaries = summaries.reshape(-1, 2 + 3 * num_dims).T.copy()
        members = members.reshape(-1, num_dims).T.copy()
        sizes, sse, (means, mins, maxs) = (
            summaries[0].astype(np.intp),
            summaries[1],
            np.split(summaries[2:], 3),
        )
        midpoints = (mins + maxs) / 2
        radii = (maxs - mins) / 2
        ends = np.cumsum(sizes)
        for model, (centers, prev_centers) in enumerate(zip(models, previous)):
            (labels, is_split), (prev_labels, was_split) = (
                assign_boxes(midpoints, radii, c) for c in (centers, prev_centers)
            )
            on_boundary = is_split | was_split
            weights = sizes * ~on_boundary
            distances = (
                weights * np.square(means - centers.T.take(labels, axis=1)).sum(axis=0)
                + sse * ~on_boundary
            )
            terms = (
                weights,
                distances,
                weights * (labels != prev_labels),
                *(weights * means),
            )
            box_totals = [np.bincount(labels, term, len(centers)) for term in terms]

            offsets = (ends[on_boundary] - np.cumsum(sizes[on_boundary])).repeat(
                sizes[on_boundary]
            )
            points = members.take(offsets + np.arange(len(offsets)), axis=1)
            labels, distances = find_nearest_centers(points, centers)
            terms = (
                None,
                distances,
                labels != find_nearest_centers(points, prev_centers)[0],
                *points,
            )
            point_totals = [np.bincount(labels, term, len(centers)) for term in terms]
            yield np.vstack(
                [
                    np.full(len(centers), model),
                    np.arange(len(centers)),
                    np.add(box_totals, point_totals),
                ]
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROW_BATCH_SIZE):
                yield pa.record_batch(
                    list(
                        np.hstack(
                            list(aggregate_batch(batch.slice(start, ROW_BATCH_SIZE)))
                        )
                    ),
                    names,
                )

    return (
        boxes.mapInArrow(
            aggregate_partition, ", ".join(f"{name} double" for name in names)
        )
        .where("size > 0")
        .groupBy(*aliased_exprs(model="int(model)", number="int(number)"))
        .agg(
            *aliased_exprs(
                size="sum(bigint(size))",
                distances="sum(distances)",
                moved="sum(bigint(moved))",
            ),
            F.array(*(F.sum(column) / F.sum("size") for column in sum_columns)).alias(
                "mean"
            ),
        )
    )
