"""Full-batch k-means that shares each pass over the data across all restarts and cluster counts.

Spark ML's KMeans fits one initialisation at a time and cannot warm-start from given clusters, so ten
restarts would read the data several hundred times. Here each iteration is one aggregation for any number
of models, and only per-cluster aggregates leave the executors. Rows are first grouped into bounding boxes,
so per-point distances are computed only near cluster boundaries.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farehouse.functions.columns import double_literal
from farehouse.operators.boxes import cluster_totals, pack_into_boxes
from farehouse.sources.scratch import temporary_tables

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300

# A fit has converged when at most this fraction of rows would be reassigned to another cluster.
TOLERANCE = 0.002

# While many rows are still being reassigned, centers overshoot their means by this fraction of the means' last update.
MOMENTUM = 0.75


@dataclass(frozen=True, eq=False)
class Scaling:
    """Standardisation to mean 0 and population deviation 1. A constant feature becomes 0."""

    features: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Scaling:
        moments = [
            f"if(min({f}) < max({f}), array(avg({f}), stddev_pop({f})), array(coalesce(min({f}), 0), 1D))"
            for f in features
        ]
        means, deviations = np.array(rows.selectExpr(*moments).first()).T
        return cls(features, means, deviations)

    @property
    def axes(self) -> list[str]:
        """The names of the standardised feature columns."""
        return [f"_scaled_{feature}" for feature in self.features]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add the standardised feature columns. Feature values must be finite."""
        # Non-nullable columns keep the generated distance code small enough for the JIT compiler.
        scaled_exprs = (
            f"coalesce(({feature} - {double_literal(mean)}) / {double_literal(deviation)}, 0) AS {axis}"
            for axis, feature, mean, deviation in zip(
                self.axes, self.features, self.means, self.deviations
            )
        )
        return rows.selectExpr("*", *scaled_exprs)


@dataclass(frozen=True, eq=False)
class Model:
    """Feature scaling parameters and standardised centers, with one row per cluster."""

    scaling: Scaling
    centers: np.ndarray

    @property
    def unscaled_centers(self) -> np.ndarray:
        return self.centers * self.scaling.deviations + self.scaling.means

    def label(self, rows: DataFrame) -> DataFrame:
        """Add `cluster`, the index of the nearest center. Ties go to the lower index."""
        if len(self.centers) == 0:
            return rows.withColumn("cluster", F.lit(None).cast("int"))
        centers = [
            dict(zip(self.scaling.axes, map(double_literal, center)))
            for center in self.centers
        ]
        return _with_nearest_center(
            self.scaling.apply(rows), centers, "cluster"
        ).select(*rows.columns, "cluster")


@dataclass(frozen=True, eq=False)
class Fit:
    """A fitted model with its row count and cost (within-cluster sum of squares).

    `converged` is false if the fit had not converged after `MAX_ITERATIONS`.
    """

    model: Model
    size: int
    cost: float
    converged: bool = True


@dataclass(frozen=True, eq=False)
class _Assignment:
    """The result of assigning all rows to `centers`. `means` covers only the non-empty (`occupied`) clusters."""

    centers: np.ndarray
    occupied: list[int]
    means: np.ndarray
    size: int
    cost: float
    moved: int

    @classmethod
    def from_totals(cls, centers: np.ndarray, clusters: Sequence[Row]) -> _Assignment:
        occupied = [cluster.number for cluster in clusters]
        sizes = [cluster.size for cluster in clusters]
        means = np.array([cluster.mean for cluster in clusters])
        # Squared distances were measured to the centers; subtracting this gives the cost relative to the means.
        correction = float(
            np.dot(sizes, np.square(means - centers[occupied]).sum(axis=1))
        )
        cost = max(sum(cluster.distances for cluster in clusters) - correction, 0.0)
        return cls(
            centers,
            occupied,
            means,
            sum(sizes),
            cost,
            sum(cluster.moved for cluster in clusters),
        )

    @property
    def sorted_means(self) -> np.ndarray:
        return np.array(sorted(self.means.tolist()))

    @property
    def is_full(self) -> bool:
        return len(self.occupied) == len(self.centers)

    @property
    def is_in_order(self) -> bool:
        """Whether the clusters are sorted by mean and none is empty."""
        return self.is_full and np.array_equal(self.means, self.sorted_means)


@dataclass(frozen=True, eq=False)
class _RunState:
    """The state of one run: its `latest` assignment and an optional momentum term (`push`) for the next centers.

    On heavy-tailed features the means drift in the same direction for dozens of passes, and momentum saves about half
    of them. A momentum step is accepted only if it lowers the cost, and convergence is checked only on plain steps.
    """

    latest: _Assignment
    push: np.ndarray | None = None
    was_pushed: bool = False
    converged: bool = False

    @property
    def next_centers(self) -> np.ndarray:
        return (
            self.latest.sorted_means
            if self.push is None
            else self.latest.sorted_means + self.push
        )

    def advanced(self, after: _Assignment) -> _RunState:
        """Return the next state, given the result of assigning the rows to `next_centers`."""
        before = self.latest
        used_momentum = self.push is not None
        within_tolerance = (
            after.moved * (1 - MOMENTUM if used_momentum else 1)
            <= TOLERANCE * after.size
        )
        if used_momentum and not (
            after.moved and after.cost < before.cost and after.is_full
        ):
            return replace(self, push=None)
        if (
            within_tolerance
            and before.is_in_order
            and not (used_momentum or self.was_pushed)
        ):
            return replace(self, converged=True)
        if within_tolerance or not after.is_in_order:
            return _RunState(after, was_pushed=used_momentum)
        return _RunState(
            after,
            MOMENTUM * (after.means - before.sorted_means),
            was_pushed=used_momentum,
        )


def fit(
    rows: DataFrame,
    features: Sequence[str],
    counts: Sequence[int],
    starts: int,
    seed: int,
) -> dict[int, Fit]:
    """Return the best fit from `fit_with_restarts` up to each cluster count, so cost never increases with the count."""
    best_fits, candidates = {}, []
    for count, restart_fits in fit_with_restarts(
        rows, features, counts, starts, seed
    ).items():
        candidates += restart_fits
        best_fits[count] = min(candidates, key=lambda candidate: candidate.cost)
    return best_fits


def fit_with_restarts(
    rows: DataFrame,
    features: Sequence[str],
    counts: Sequence[int],
    starts: int,
    seed: int,
) -> dict[int, list[Fit]]:
    """Fit `starts` seeded runs per cluster count on the standardised features of all rows.

    `rows` is read once per center, so it should be materialized. Clusters are numbered in lexicographic order
    of their means. The fits for one cluster count do not depend on which other counts are requested.
    """
    scaling = Scaling.fit(rows, features)
    initial_centers = _init_centers(rows, scaling, max(counts), starts, seed)
    if not initial_centers[0].size:
        return {
            count: [Fit(Model(scaling, initial_centers[0]), 0, 0.0)] for count in counts
        }
    with temporary_tables(rows.sparkSession, "boxes") as store:
        boxes = store(pack_into_boxes(scaling.apply(rows).select(*scaling.axes)))
        fits = _converge(
            boxes,
            scaling,
            [
                centers[:count]
                for count in sorted(counts)
                for centers in initial_centers
            ],
        )
    return {
        count: fits[index * starts : (index + 1) * starts]
        for index, count in enumerate(sorted(counts))
    }


def refine(
    rows: DataFrame, features: Sequence[str], initial_cluster: Column, iterations: int
) -> DataFrame:
    """Add `cluster` by running a fixed number of deterministic k-means iterations from `initial_cluster`.

    Each iteration computes the cluster means and reassigns every row to the nearest one. Empty clusters
    are dropped, and the others keep their ids.
    """
    scaling = Scaling.fit(rows, features)
    scaled_df = scaling.apply(rows)
    initial_means = np.array(
        sorted(scaled_df.groupBy(initial_cluster).avg(*scaling.axes).collect())
    )
    if len(initial_means) == 0 or iterations == 0:
        return rows.withColumn("cluster", initial_cluster)

    cluster_ids = initial_means[:, 0].astype(int)
    centers = initial_means[:, 1:]
    with temporary_tables(rows.sparkSession, "boxes") as store:
        boxes = store(pack_into_boxes(scaled_df.select(*scaling.axes)))
        for _ in range(iterations - 1):
            (assignment,) = _assign(boxes, [centers])
            cluster_ids, centers = cluster_ids[assignment.occupied], assignment.means
    labelled_df = Model(scaling, centers).label(rows)
    return labelled_df.withColumn(
        "cluster", F.get(F.lit(cluster_ids.tolist()), "cluster")
    )


def _init_centers(
    rows: DataFrame, scaling: Scaling, count: int, starts: int, seed: int
) -> list[np.ndarray]:
    """Initialise centers with k-means++. Each pass samples one point per run, weighted by squared distance.

    Sampling takes the minimum of exponential keys hashed from the features, so it does not depend on
    partitioning. A run gets fewer than `count` centers if there are not enough distinct points.
    """
    points = scaling.apply(rows).select(
        *scaling.axes, F.xxhash64(F.lit(seed), *scaling.features).alias("draw")
    )
    centers_by_run = [np.empty((0, len(scaling.axes)))] * starts
    for step in range(count):
        if step == 0:
            weighted = points.selectExpr(
                "*",
                f"explode(sequence(0, {starts - 1})) AS model",
                "1D AS start_distance",
            )
        else:
            weighted = _assign_clusters_per_model(
                points, scaling.axes, {"start": centers_by_run}
            ).where("start_distance > 0")
        key = f"-ln((shiftrightunsigned(xxhash64(draw, model, {step}), 12) + 0.5D) / {2**52}) / start_distance"
        grouped = weighted.withColumn("key", F.expr(key)).groupBy("model")
        sampled_centers = grouped.agg(
            *(F.min_by(axis, "key") for axis in scaling.axes)
        ).collect()
        if not sampled_centers:
            break
        for model, *center in sampled_centers:
            centers_by_run[model] = np.vstack([centers_by_run[model], center])
    return centers_by_run


def _converge(
    boxes: DataFrame, scaling: Scaling, starts: Sequence[np.ndarray]
) -> list[Fit]:
    """Iterate each run until its clusters are sorted and the fraction of reassigned rows is within `TOLERANCE`."""
    states = [_RunState(assignment) for assignment in _assign(boxes, starts)]
    unconverged = range(len(states))
    for _ in range(MAX_ITERATIONS):
        next_assignments = _assign(
            boxes,
            [states[model].next_centers for model in unconverged],
            previous=[states[model].latest.centers for model in unconverged],
        )
        for model, after in zip(unconverged, next_assignments):
            states[model] = states[model].advanced(after)
        unconverged = [model for model in unconverged if not states[model].converged]
        if not unconverged:
            break
    else:
        log.warning(
            "%d k-means starts did not converge in %d iterations.",
            len(unconverged),
            MAX_ITERATIONS,
        )
    return [
        Fit(
            Model(scaling, state.latest.centers),
            state.latest.size,
            state.latest.cost,
            state.converged,
        )
        for state in states
    ]


def _assign(
    boxes: DataFrame,
    models: Sequence[np.ndarray],
    previous: Sequence[np.ndarray] | None = None,
) -> list[_Assignment]:
    """Assign rows to clusters for all models in one pass, counting reassignments from the `previous` centers."""
    clusters = defaultdict(list)
    for cluster in sorted(cluster_totals(boxes, models, previous or models).collect()):
        clusters[cluster.model].append(cluster)
    return [
        _Assignment.from_totals(centers, clusters[model])
        for model, centers in enumerate(models)
    ]


def _assign_clusters_per_model(
    points: DataFrame,
    axes: Sequence[str],
    center_sets: Mapping[str, Sequence[np.ndarray]],
) -> DataFrame:
    """Explode each row into one row per `model`, and add a nearest-center column for each entry of `center_sets`.

    Centers are passed as data rather than as constants in the generated code, so it is compiled once for all
    iterations. Models with fewer centers are padded with their last center, and padding never wins a tie.
    """
    slots = range(
        max(len(centers) for models in center_sets.values() for centers in models)
    )
    fields = {
        name: [{axis: f"{name}{slot}{axis}" for axis in axes} for slot in slots]
        for name in center_sets
    }
    field_names = [
        "model",
        *(
            field
            for centers in fields.values()
            for center in centers
            for field in center.values()
        ),
    ]

    def build_struct_sql(model: int, sets: Sequence[np.ndarray]) -> str:
        coordinates = np.ravel(
            [centers.take(slots, axis=0, mode="clip") for centers in sets]
        )
        return f"struct({model}, {', '.join(map(double_literal, coordinates))})"

    structs_sql = ", ".join(
        build_struct_sql(model, sets)
        for model, sets in enumerate(zip(*center_sets.values()))
    )
    exploded_df = points.selectExpr(
        "*", f"inline(array({structs_sql})) AS ({', '.join(field_names)})"
    )
    for name, centers in fields.items():
        exploded_df = _with_nearest_center(exploded_df, centers, name)
    return exploded_df


def _with_nearest_center(
    points: DataFrame, centers: Sequence[Mapping[str, str]], name: str
) -> DataFrame:
    """Add the index of the nearest center as `name`, and the squared distance to it as `<name>_distance`.

    Each center maps feature columns to the SQL expressions for its coordinates.
    """
    distances = {
        f"_to{index}": " + ".join(
            f"({axis} - {coord}) * ({axis} - {coord})" for axis, coord in center.items()
        )
        for index, center in enumerate(centers)
    }
    when_clauses = " ".join(
        f"WHEN {distance} THEN {index}" for index, distance in enumerate(distances)
    )
    return (
        points.selectExpr(
            "*", *(f"{sql} AS {distance}" for distance, sql in distances.items())
        )
        .selectExpr(
            "*", f"least(double('inf'), {', '.join(distances)}) AS {name}_distance"
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(distances)})",
            f"CASE {name}_distance {when_clauses} END AS {name}",
        )
    )
