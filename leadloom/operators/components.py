"""Connected components of a graph given as a table of edges.

The method is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), sped up by union-find. In each pass, every task finds the components of its own
edges and roots each at the node with the lowest hash. A node seen by several tasks links their
roots, and those links are the edges of the next pass. For any graph shape, each pass removes a steady
fraction of the nodes and never increases the edge count. A task emits a node once per block of edges,
so the edges of a high-degree node are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from leadloom.operators.joins import salted_lookup
from leadloom.session import materialize_as_table, observed, new_scratch_path

# Approximate bytes of edges that a task buffers at a time. Merging them takes a few times as much memory.
_BLOCK_BYTES = 4 * 2**20

# Metrics observed while a pass is written. Labels are themselves nodes of the pass, which bounds their size.
_BOUNDARY_NODE_COUNT = "count_if(size(other_roots) > 0)"
_LABEL_BYTES = "count(1) * 2 * (16 + coalesce(max(octet_length(string(node))), 0))"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the non-null columns `a` and `b` with its `component`, identified by a member node.

    A self-loop includes a node in the result without connecting it to any other.
    """
    scratch_dir = new_scratch_path(edges.sparkSession, "components")
    passes, label_sizes, boundary_count = [], [], True
    while boundary_count:
        write_pass = partial(
            materialize_as_table, path=f"{scratch_dir}/pass-{len(passes)}"
        )
        merged, (boundary_count, size) = observed(
            _merge_roots(edges, seed=len(passes)),
            write_pass,
            _BOUNDARY_NODE_COUNT,
            _LABEL_BYTES,
        )
        passes.append(merged.select("node", "target"))
        label_sizes.append(size)
        edges = merged.selectExpr("explode(other_roots) AS a", "target AS b")

    labels = passes.pop().withColumnRenamed("target", "component")
    for node_targets in reversed(passes):
        target_labels = labels.withColumnRenamed("node", "target")
        joined = salted_lookup(
            node_targets,
            target_labels,
            "target",
            spread_by="node",
            details_size=label_sizes.pop(),
        )
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def relabel_edges(edges: DataFrame, nodes: DataFrame, label: str) -> DataFrame:
    """Replace both endpoints of each edge with the `label` of their `node`. `edges` must be cheap to recompute."""
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        labels = nodes.selectExpr(f"node AS {endpoint}", f"{label} AS new_{endpoint}")
        relabelled = salted_lookup(
            relabelled,
            labels,
            endpoint,
            "inner",
            spread_by=other_endpoint,
            measure_on=edges,
        )
    return relabelled.selectExpr("new_a AS a", "new_b AS b")


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing each `a[i]` and `b[i]`. `root` maps every index to the lowest member of its set."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its lowest-hash local root as `target` and the rest as `other_roots`."""
    node_type = edges.schema["a"].dataType.simpleString()
    min_hash_root = f"array_min(transform(roots, root -> struct(xxhash64({seed}, root) AS draw, root AS root))).root"
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_draw", f"xxhash64({seed}, b) AS b_draw"
        )
        .mapInArrow(_roots_by_block, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
        .withColumn("target", expr(min_hash_root))
        .selectExpr("node", "target", "array_remove(roots, target) AS other_roots")
    )


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Recursively halve a batch into zero-copy slices until each fits in a block or holds a single edge."""
    if batch.nbytes <= _BLOCK_BYTES or len(batch) <= 1:
        return [batch]
    mid = len(batch) // 2
    return _split_batch(batch[:mid]) + _split_batch(batch[mid:])


def _next_block(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    block, size = [], 0
    while size < _BLOCK_BYTES and (batch := next(batches, None)) is not None:
        block.append(batch)
        size += batch.nbytes
    return block


def _find_local_roots(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("a", "b") for batch in block]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [batch[column] for column in ("a_draw", "b_draw") for batch in block]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    root = union_sets(
        np.arange(len(nodes)), *np.argsort(hash_order)[codes].reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _roots_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each block of edges, releasing one block before reading the next."""
    slices = chain.from_iterable(map(_split_batch, batches))
    yield from map(_find_local_roots, iter(partial(_next_block, slices), []))
