"""Compute connected components over a bounded chunk of edges within a single task.

This module imports nothing from this package and is pickled by value with each task, so the package
does not need to be installed on executors.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _min_component_labels(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node id in its component, given undirected edges `src[i]`-`dst[i]`."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def chunk_roots(
    batches: Iterable[pd.DataFrame], batches_per_chunk: int | None
) -> Iterator[pd.DataFrame]:
    """Map each node in a chunk to the lowest-ranked node in its component, using only that chunk's edges."""
    batches = iter(batches)
    while chunk := list(islice(batches, batches_per_chunk)):
        edges = pd.concat(chunk)
        endpoints = pd.concat(
            edges[[f"{end}_rank", "book_id", end]].set_axis(
                ["rank", "book_id", "node"], axis=1
            )
            for end in "ab"
        )
        node_ids = endpoints.groupby(["rank", "book_id", "node"]).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(node_ids, return_index=True)[1]]
        root = _min_component_labels(
            len(nodes), node_ids[: len(edges)], node_ids[len(edges) :]
        )
        yield nodes[["book_id", "node"]].assign(root=nodes["node"].to_numpy()[root])
