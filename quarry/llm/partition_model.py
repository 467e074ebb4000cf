"""A learned partitioning of vectors: a balanced cut of their neighbour graph and a
small network that predicts a vector's part.

Fitted on a bounded sample with numpy; see :mod:`quarry.llm.vector_search` for its use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class PartitionModel:
    """One hidden layer; rows of ``chances`` are the probabilities of the parts."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        inner = np.maximum(directions(vectors) @ self.hidden + self.hidden_bias, 0)
        return softmax(inner @ self.out + self.out_bias)


def directions(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def neighbour_graph(points: np.ndarray, degree: int, block: int = 1024) -> np.ndarray:
    """The ``degree`` nearest other points of every point, by inner product."""
    found = []
    for start in range(0, len(points), block):
        near = points[start:start + block] @ points.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced_cut(graph: np.ndarray, points: np.ndarray, parts: int, slack: float = 1.1, sweeps: int = 12) -> np.ndarray:
    """Label the points so that neighbours share a part and no part exceeds its share by more than ``slack``.

    Starts from halving the points along their widest directions; then each point
    in turn, those with most to gain first, moves to the part that holds most of its
    neighbours and still has room.
    """
    groups = [np.arange(len(points))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = points[group] - points[group].mean(axis=0)
        widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(centred @ widest, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    part = np.empty(len(points), dtype=np.int64)
    for number, group in enumerate(groups):
        part[group] = number
    room = int(np.ceil(slack * len(points) / parts)) - np.bincount(part, minlength=parts)
    for _ in range(sweeps):
        votes = neighbour_shares(graph, part, parts)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        moved = 0
        for point in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            for target in np.argsort(-votes[point], kind="stable")[:3]:
                if target == part[point]:
                    break
                if room[target] > 0:
                    room[part[point]] += 1
                    room[target] -= 1
                    part[point] = target
                    moved += 1
                    break
        if moved < len(part) // 200:
            break
    return part


def neighbour_shares(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """For every point, the share of its neighbours in each part."""
    cells = np.arange(len(graph))[:, None] * parts + part[graph]
    return np.bincount(cells.ravel(), minlength=len(graph) * parts).reshape(len(graph), parts) / graph.shape[1]


def fit_partitions(vectors: np.ndarray, parts: int, degree: int = 20, width: int = 128, epochs: int = 25,
                   seed: int = 7) -> PartitionModel:
    """Cut the sample's neighbour graph, then learn where a vector and its neighbours lie."""
    random = np.random.default_rng(seed)
    points = directions(vectors)
    graph = neighbour_graph(points, min(degree, len(points) - 1))
    part = balanced_cut(graph, points, parts)
    wanted = (0.5 * np.eye(parts)[part] + 0.5 * neighbour_shares(graph, part, parts)).astype(np.float32)
    size = points.shape[1]
    weights = [random.normal(0, (2 / size) ** 0.5, (size, width)), np.zeros(width),
               random.normal(0, (1 / width) ** 0.5, (width, parts)), np.zeros(parts)]
    weights = [w.astype(np.float32) for w in weights]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        order = random.permutation(len(points))
        for start in range(0, len(points), 256):
            rows = order[start:start + 256]
            inner = np.maximum(points[rows] @ weights[0] + weights[1], 0)
            error = (softmax(inner @ weights[2] + weights[3]) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (inner > 0)
            step += 1
            for k, slope in enumerate((points[rows].T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope ** 2
                weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
    return PartitionModel(*weights)
