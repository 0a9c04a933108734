"""Reduce the edges found by a task to a spanning forest before they are shuffled."""

import numpy as np


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (node, root) edges of a forest with the same connected components. Runs locally in a task."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a = endpoints[: len(src)]
    b = endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]
