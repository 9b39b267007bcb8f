"""Connected components by iterative graph contraction.

Each iteration merges every node into a connected node of low random priority, shrinking the graph
by a constant factor. The number of iterations is logarithmic in the component size, regardless of
its diameter (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from leadline.operators.lookup import lookup_join
from leadline.session import materialize_as_table

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected ``edges`` between columns ``a`` and ``b``.

    Returns one row per ``node`` that has an edge, with its component's smallest node as
    ``group_id`` and node count as ``group_size``. Self-loops are ignored.
    """
    root_mappings = []
    edges = _deduplicate_edges(edges)
    while not root_mappings or not edges.isEmpty():
        root_mappings.append(
            materialize_as_table(_choose_roots(edges, seed=len(root_mappings)))
        )
        edges = _deduplicate_edges(_contract_edges(edges, root_mappings[-1]))

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = lookup_join(
            mapping, roots.toDF("root", "_final"), ["root"], "left", "node"
        )
        roots = materialize_as_table(
            roots.selectExpr("node", "coalesce(_final, root) AS root")
        )

    components = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(roots, components, ["root"], spread_by="node").drop("root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate undirected edges and self-loops."""
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_table(ordered.distinct())


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Choose as each node's ``root`` the lowest-priority connected node found by any task."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({seed}, a) AS a_priority",
        f"xxhash64({seed}, b) AS b_priority",
    )
    candidates = ranked.mapInArrow(
        _find_batch_roots, f"node {node_type}, root {node_type}"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(root, xxhash64({seed}, root)) AS root")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their roots."""
    with_a_root = lookup_join(edges, roots.toDF("a", "a_root"), ["a"], spread_by="b")
    with_both_roots = lookup_join(
        with_a_root, roots.toDF("b", "b_root"), ["b"], spread_by="a"
    )
    return with_both_roots.selectExpr("a_root AS a", "b_root AS b")


def _find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find component roots within each Arrow batch, saving iterations once the graph is small."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]])
        priority_order = np.argsort(
            np.concatenate([batch["a_priority"], batch["b_priority"]])
        )
        encoded = endpoints.take(priority_order).dictionary_encode()
        node_indices = np.empty(len(endpoints), dtype=np.int64)
        node_indices[priority_order] = encoded.indices
        nodes = encoded.dictionary
        roots = label_components(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node index in its component."""
    roots = np.arange(size)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
