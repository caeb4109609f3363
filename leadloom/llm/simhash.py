"""Near-duplicate document detection with SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first. The distinct fingerprints are then assigned to *shards* by
blocks of their bits, so any two within the Hamming radius share a shard (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", WWW 2007). Each shard is indexed as a BK-tree and probed
with its own fingerprints. A skewed shard is split into trees of bounded size, which are joined to the
shard's other parts by broadcast, or by shuffle if they are too large. Tasks emit only a spanning
forest of the edges they find, which preserves connectivity without materializing all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    xxhash64,
)

from leadloom.llm.bk_trees import build_bk_trees, search
from leadloom.llm.expressions import TEXT_SQL, unique_column_name
from leadloom.operators.components import connected_components, union_sets
from leadloom.operators.joins import broadcast_if_small, lookup, salted_lookup
from leadloom.session import stage

_BITS = 64
_SEED = 42
# Shard keys are widened when the expected shard size for unrelated fingerprints exceeds this.
_MEAN_SHARD_SIZE = 64
_TREE_BATCH_SIZE = 256
_HASH_BATCH_SIZE = 2**15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as the strict bitwise majority of the shingles' XXH64 hashes. Lowercasing is ASCII-only.

    A text shorter than a shingle is treated as a single shingle, and a text without words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a long) and `component_id`, its connected component's smallest id.

    Fingerprints match if their Hamming distance is at most `radius`. Null and empty texts have
    fingerprint 0 and match like any other. Duplicate rows are preserved. Null ids are ignored when
    choosing `component_id`, so it is null only if every id in the group is null.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = documents.select(
        "doc_id", simhash_udf(expr(f"binary({TEXT_SQL})")).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, radius)


def group_fingerprints(df: DataFrame, radius: int, tree_size: int = 1024) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. `tree_size` affects partitioning but not the result."""
    if not 0 <= radius < _BITS // 2:
        raise ValueError(f"radius must be from 0 to {_BITS // 2 - 1}")
    df = stage(df, "fingerprints")
    distinct = stage(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    trees = stage(
        _build_shard_trees(
            distinct, compute_shard_masks(distinct.count(), radius), tree_size
        ),
        "bk-trees",
    )
    components = connected_components(_find_edges(trees, radius)).withColumnRenamed(
        "node", "fingerprint"
    )
    members = stage(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        ),
        "fingerprint-groups",
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return salted_lookup(
        df, component_lookup, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Apart from that, rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    duplicates = (
        groups.groupBy("doc_id")
        .agg(expr("bool_and(doc_id != component_id) AS is_copy"))
        .where("is_copy")
    )
    hash_column = unique_column_name()
    retained = documents.join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    ).withColumn(hash_column, xxhash64("text"))
    return retained.dropDuplicates(["doc_id", hash_column]).drop(hash_column)


def compute_shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that two values within Hamming distance `radius` are equal under at least one mask.

    At most `radius` blocks can differ, whatever the block count. More blocks mean more masks but wider
    ones, which keeps shards small as the corpus grows.
    """
    num_blocks = radius + 1
    while num_fingerprints > _MEAN_SHARD_SIZE * 2 ** (
        _BITS * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    distinct: DataFrame, masks: list[int], tree_size: int
) -> DataFrame:
    """Build a BK-tree for each `part` of each `shard` that holds more than one fingerprint."""
    sharded = distinct.select(
        "fingerprint", explode(lit(masks)).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS shard")
    skewed_shards = (
        sharded.groupBy("shard")
        .agg(expr(f"ceil(count(*) / {tree_size}) AS parts"))
        .where("parts > 1")
    )
    return (
        lookup(sharded, skewed_shards, "shard")
        .fillna({"parts": 1})
        .groupBy("shard", "parts", expr("pmod(xxhash64(fingerprint), parts) AS part"))
        .agg(collect_list("fingerprint").alias("nodes"))
        .where("size(nodes) > 1 OR parts > 1")
        .withColumn(
            "parents", arrow_udf(_compute_parent_indices, "array<int>")("nodes")
        )
    )


def _compute_parent_indices(nodes: pa.Array) -> pa.Array:
    values, offsets, roots = _flatten_lists(nodes)
    parents = build_bk_trees(values, roots)
    return pa.ListArray.from_arrays(
        offsets, np.maximum(parents - roots, -1).astype(np.int32)
    )


def _find_edges(trees: DataFrame, radius: int) -> DataFrame:
    within_part = trees.selectExpr("nodes", "parents", "nodes AS probes")
    probe_side = trees.where("part > 0").selectExpr(
        "shard", "explode(sequence(0, part - 1)) AS part", "nodes AS probes"
    )
    build_side = broadcast_if_small(
        trees.where("part < parts - 1").select("shard", "part", "nodes", "parents")
    )
    cross_part = (
        probe_side.repartition("shard", "part")
        .join(build_side, ["shard", "part"])
        .select(*within_part.columns)
    )
    return within_part.union(cross_part).mapInArrow(
        partial(_iter_spanning_edges, radius=radius), "a long, b long"
    )


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TREE_BATCH_SIZE):
            trees = batch.slice(start, _TREE_BATCH_SIZE)
            values, offsets, roots = _flatten_lists(trees["nodes"])
            probes, probe_offsets, _ = _flatten_lists(trees["probes"])
            parents = trees["parents"].flatten().to_numpy()
            parents = np.where(parents < 0, -1, parents + roots)
            vertices, vertex_indices = np.unique(
                np.concatenate([values, probes]), return_inverse=True
            )
            components = np.arange(len(vertices))
            for probe, node in search(
                values,
                parents,
                probes,
                np.repeat(offsets[:-1], np.diff(probe_offsets)),
                radius,
            ):
                components = union_sets(
                    components,
                    vertex_indices[len(values) + probe],
                    vertex_indices[node],
                )
            is_non_root = vertices[components] != vertices
            yield pa.record_batch(
                {"a": vertices[is_non_root], "b": vertices[components][is_non_root]}
            )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, the list offsets, and the start offset of each value's list."""
    sizes = lists.value_lengths().to_numpy()
    offsets = np.concatenate([[0], sizes.cumsum()])
    return lists.flatten().to_numpy(), offsets, np.repeat(offsets[:-1], sizes)
