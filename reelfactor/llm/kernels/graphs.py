"""Task-local connected components, used to reduce the number of edges before a shuffle."""

import numpy as np


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node ID in their connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
