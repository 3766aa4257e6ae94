"""Brute-force reference implementations of the library's optimised algorithms."""

from collections.abc import Iterable

import numpy as np


def groups(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components with at least two nodes."""
    component_by_node = {}
    for src, dst in edges:
        src_component = component_by_node.setdefault(src, {src})
        dst_component = component_by_node.setdefault(dst, {dst})
        if src_component is not dst_component:
            src_component |= dst_component
            component_by_node.update(dict.fromkeys(dst_component, src_component))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def pairwise_haversine_metres(
    left_points: np.ndarray, right_points: np.ndarray
) -> np.ndarray:
    """Return the haversine distance matrix between two sets of points, in metres."""
    left_rad = np.radians(left_points)[:, None]
    right_rad = np.radians(right_points)[None]
    lat_term, lng_term = np.moveaxis(np.sin((left_rad - right_rad) / 2) ** 2, -1, 0)
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(
                lat_term
                + np.cos(left_rad[..., 0]) * np.cos(right_rad[..., 0]) * lng_term
            )
        )
    )


def lstm_forward(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Run one time step through the full LSTM layers from a zero state, then apply the dense and output layers."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    *lstm_weights, dense_kernel, dense_bias, output_kernel, output_bias = (
        array.astype(np.float64) for array in weights
    )
    for kernel, recurrent_kernel, bias in zip(
        lstm_weights[::3], lstm_weights[1::3], lstm_weights[2::3]
    ):
        hidden = cell = np.zeros((len(x), len(recurrent_kernel)))
        input_gate, forget_gate, candidate, output_gate = np.split(
            x @ kernel + hidden @ recurrent_kernel + bias, 4, axis=1
        )
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        x = sigmoid(output_gate) * np.tanh(cell)
    exp_logits = np.exp(
        np.maximum(x @ dense_kernel + dense_bias, 0) @ output_kernel + output_bias
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def k_means(points: np.ndarray, count: int, iterations: int) -> list[tuple]:
    """Run k-means seeded from the densest one-degree grid cells, and return each zone's number, centroid and size."""
    cells, cell_indices, cell_counts = np.unique(
        np.floor(points) + 0.0, axis=0, return_inverse=True, return_counts=True
    )
    densest_cells = sorted(
        range(len(cells)), key=lambda cell: (-cell_counts[cell], *cells[cell])
    )[:count]
    centroids = np.array(
        [points[cell_indices == cell].mean(axis=0) for cell in densest_cells]
    )
    for _ in range(iterations):
        assignments = (
            ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        )
        for zone in np.unique(assignments):
            centroids[zone] = points[assignments == zone].mean(axis=0)
    return [
        (zone + 1, *centroid.tolist(), int((assignments == zone).sum()))
        for zone, centroid in enumerate(centroids)
    ]
