"""In-memory NumPy reference implementations of the analytics algorithms."""

from __future__ import annotations

import numpy as np


def standardize(points: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = points if like is None else like
    return (points - like.mean(axis=0)) / np.where(
        np.ptp(like, axis=0) > 0, like.std(axis=0), 1
    )


def assign_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * np.sum(labels == label)
        for label in np.unique(labels)
    )


def k_means(points: np.ndarray, labels: np.ndarray, iterations: int) -> np.ndarray:
    for _ in range(iterations):
        labels = np.unique(labels)[
            assign_clusters(points, cluster_means(points, labels))
        ]
    return labels


def page_rank(weights: np.ndarray, iterations: int, damping: float) -> np.ndarray:
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    ranks = np.full(len(weights), 1 / len(weights))
    for _ in range(iterations):
        ranks = (1 - damping) / len(weights) + damping * ranks @ (
            out_weights / out_weights.sum(axis=1, keepdims=True)
        )
    return ranks
