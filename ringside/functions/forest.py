"""Graph algorithms that run on a task's local edges to reduce shuffle volume."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges from ``src`` to ``dst`` and return the smallest ID in each node's component.

    Node IDs start at 0. ``roots`` is the previous result, or ``arange(n)`` on the first call.
    """
    roots = roots.copy()
    while ((src := roots[src]) != (dst := roots[dst])).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def relax_edges(
    depths: np.ndarray, frontier: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Relax edges outward from the ``frontier`` nodes until no node's depth decreases."""
    depths, order = depths.copy(), src.argsort()
    targets = dst[order]
    offsets = src[order].searchsorted(np.arange(len(depths) + 1))
    while len(frontier):
        degrees = offsets[frontier + 1] - offsets[frontier]
        shifts = offsets[frontier + 1] - degrees.cumsum()
        out_edges = shifts.repeat(degrees) + np.arange(degrees.sum())
        neighbors = targets[out_edges]
        candidate_depths = depths[frontier].repeat(degrees) + 1
        frontier = np.unique(neighbors[candidate_depths < depths[neighbors]])
        np.minimum.at(depths, neighbors, candidate_depths)
    return depths
