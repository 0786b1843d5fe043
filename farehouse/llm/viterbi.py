"""Viterbi decoding for local sequences and for sequences distributed across many tasks.

A *step* is a square matrix of the best score from each state to every state. The max-plus product of consecutive steps
is also a step, so long sequences can be decoded by tree reduction. The last state index is the start state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.skew import null_safe_join
from farehouse.llm.tasks import map_rows
from farehouse.sources.scratch import Materializer

FAN_IN = 1024


def best_path(
    steps: Iterable[np.ndarray], entry: int | None = None, final: int | None = None
) -> list[int]:
    """Return the state after each step on the Viterbi path, starting from `entry` and ending in `final` if given.

    Requires at least one step. Ties are broken by the lowest state index.
    """
    steps = iter(steps)
    scores = next(steps)[-1 if entry is None else entry]
    backpointers = []
    for step in steps:
        candidates = scores[:, None] + step
        backpointers.append(candidates.argmax(axis=0).astype(np.uint8).tobytes())
        scores = candidates.max(axis=0)
    path = [int(scores.argmax()) if final is None else final]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return path[::-1]


def combine_steps(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the flattened max-plus product of the step matrices."""
    return reduce(lambda acc, step: (acc[:, :, None] + step).max(axis=1), steps).ravel()


def boundary_states(
    parts: DataFrame, store: Materializer, fan_in: int = FAN_IN
) -> DataFrame:
    """Compute each part's `entry` and `final` state on the Viterbi path from rows of `sequence`, `part` and `step`.

    `entry` is null for a sequence's first part, and `final` is null for its last. No task holds more than
    `fan_in` steps of a sequence.
    """
    children = aliased_exprs(children="sort_array(collect_list(struct(part, step)))")
    part_groups = parts.groupBy(
        "sequence", *aliased_exprs(family=f"part div {fan_in:d}")
    ).agg(*children)
    part_groups = store(part_groups.toDF("sequence", "part", "children"))
    if part_groups.where("part > 0").isEmpty():
        with_boundaries = part_groups.withColumns(
            dict.fromkeys(["entry", "final"], F.lit(None).cast("int"))
        )
    else:
        parents = map_rows(
            part_groups, _merge_children, "sequence long, part long, step array<double>"
        )
        with_boundaries = null_safe_join(
            part_groups, boundary_states(parents, store, fan_in), ["sequence", "part"]
        )
    return map_rows(
        with_boundaries.drop("part"),
        _child_boundary_states,
        "sequence long, part long, entry int, final int",
    )


def _merge_children(sequence: int, part: int, children: list[dict]) -> Iterator[tuple]:
    yield sequence, part, combine_steps(_step_matrices(children))


def _child_boundary_states(
    sequence: int, children: list[dict], entry: int | None, final: int | None
) -> Iterator[tuple]:
    boundaries = [entry, *best_path(_step_matrices(children), entry, final)[:-1], final]
    for child, child_entry, child_final in zip(children, boundaries, boundaries[1:]):
        yield sequence, child["part"], child_entry, child_final


def _step_matrices(children: list[dict]) -> Iterator[np.ndarray]:
    return (
        np.reshape(child["step"], (isqrt(len(child["step"])), -1)) for child in children
    )
