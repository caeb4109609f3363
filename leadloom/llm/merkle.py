"""Build and verify a Merkle manifest of a corpus: a root digest and an inclusion proof per document.

Each group of documents (e.g. a language) forms a tree, and the group subroots form a top-level
tree. A parent digest is the SHA-256 of its children's concatenated hex digests. Each pass builds
about ten levels from blocks of consecutive nodes, so a whole group never has to fit in one task.

Proofs are assembled by pointer jumping (Wyllie, "The complexity of parallel computations", 1979).
Each node stores an ancestor pointer and the sibling digests on the path to that ancestor. A
self-join appends the ancestor's proof segment and copies its pointer, doubling the distance
covered. Six joins are enough for any corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct

from leadloom.functions.columns import sql_name
from leadloom.llm.expressions import let
from leadloom.operators.joins import lookup, salted_lookup, union_by_name
from leadloom.operators.ordering import number_rows_within_groups
from leadloom.session import eager_shuffle_cleanup, stage, stage_with_metrics

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK_NODES = 1024
# Cannot collide with a group key: null is encoded as `-` and all other values are length-prefixed.
_TOP_TREE = ""
_NODE_ADDRESS_SCHEMA = "STRUCT<tree STRING, level INT, position BIGINT>"
_DIGEST_BYTES = 32


@dataclass(frozen=True)
class _Forest:
    nodes: DataFrame
    height: int


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
    return expr(f"sha2(concat({', '.join(map(_encode_field_sql, fields))}), 256)")


def compute_root_from_proof(leaf_sql: str, proof_sql: str = "proof") -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    children_sql = "lower(hex(step.before)) || digest || lower(hex(step.after))"
    return expr(
        f"aggregate({proof_sql}, {leaf_sql}, (digest, step) -> sha2({children_sql}, 256))"
    )


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    arity: int = 2,
) -> DataFrame:
    """Return each row's `doc_id`, `leaf` digest, group `subroot`, `root` and inclusion `proof`.

    A proof has one step per level, holding the raw sibling digests `before` and `after` the node.
    Each run of `arity` consecutive nodes gets a parent, as does a shorter final run. In a single-leaf
    group, the leaf is the subroot.

    Groups are sorted by UTF-8 bytes and leaves by `doc_id`, nulls first. Ties on id are broken by
    digest, and each duplicate row gets its own leaf. Null and empty values hash differently in every
    field, and columns outside `fields` are not hashed. Empty input produces an empty manifest.
    """
    if not 2 <= arity <= _BLOCK_NODES:
        raise ValueError(f"arity must be from 2 to {_BLOCK_NODES}")
    leaves = documents.select(
        expr(_encode_field_sql(group_by)).alias("tree"),
        col("doc_id").cast("long"),
        leaf_digest(fields).alias("digest"),
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        numbered_leaves = number_rows_within_groups(
            stage(leaves, "leaves"), ["tree"], ["doc_id", "digest"], "position"
        )
        group_forest = _build_forest(
            numbered_leaves.withColumnRenamed("doc_id", "label"), arity
        )
        subroots = group_forest.nodes.where("parent IS NULL").selectExpr(
            "if(node.tree = '-', NULL, substring(node.tree, instr(node.tree, ':') + 1)) AS name",
            "digest",
            "node AS label",
        )
        top_tree = _build_forest(
            number_rows_within_groups(subroots, [], ["name"], "position").withColumn(
                "tree", lit(_TOP_TREE)
            ),
            arity,
        )
        # A leaf-to-root path has one node per level, plus the root.
        return _run_pointer_jumping(
            _init_ancestor_pointers(group_forest.nodes, top_tree.nodes),
            group_forest.height + top_tree.height + 1,
            arity,
        )


def verify_manifest(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Add `folded_root`, recomputed from the current document, and a `verified` flag to each manifest entry.

    An entry whose row is unchanged is verified even if other rows share its id. Otherwise, the check
    falls back to the row with the same id and the smallest digest. If there is none, `folded_root` is
    null and `verified` is false. Id matching is null-safe. To detect added rows, use
    `find_unlisted_documents`.
    """
    join_keys = ["doc_id", "leaf"]
    current_leaves = stage(
        documents.select(col("doc_id").cast("long"), leaf_digest(fields).alias("leaf")),
        "found-leaves",
    )
    changed_entries = lookup(
        manifest.select(*join_keys).distinct(),
        current_leaves.distinct(),
        join_keys,
        "left_anti",
        nulls_match=True,
    )
    fallback_leaves = current_leaves.groupBy("doc_id").agg(
        F.min("leaf").alias("stand_in")
    )
    changed_entries = lookup(
        changed_entries, fallback_leaves, "doc_id", nulls_match=True
    ).withColumn("is_changed", lit(True))
    return (
        lookup(manifest, changed_entries, join_keys, nulls_match=True)
        .select(
            *manifest.columns,
            compute_root_from_proof("if(is_changed, stand_in, leaf)").alias(
                "folded_root"
            ),
        )
        .withColumn("verified", expr("folded_root <=> root"))
    )


def find_unlisted_documents(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the `doc_id` and `leaf` of added or changed rows that are missing from the manifest."""
    current_leaves = documents.select("doc_id", leaf_digest(fields).alias("leaf"))
    return lookup(
        current_leaves, manifest.select("leaf").distinct(), "leaf", "left_anti"
    ).select("doc_id", "leaf")


def _encode_field_sql(field: str) -> str:
    text_sql = f"string({sql_name(field)})"
    return f"coalesce(octet_length({text_sql}) || ':' || {text_sql}, '-')"


def _build_forest(base_nodes: DataFrame, arity: int) -> _Forest:
    """Build a Merkle tree per `tree` key from its `group_size` digests, each with a `position` and a `label`.

    Each output row has a `node` address, a `digest`, its siblings in `step`, and a `parent` (null for roots).
    """
    levels_per_pass = int(math.log2(_BLOCK_NODES) / math.log2(arity))
    layers = []
    while True:
        max_level = (len(layers) + 1) * levels_per_pass
        is_pending = f"node.level = {max_level} AND parent IS NOT NULL"
        layer, (height, pending_count) = stage_with_metrics(
            _build_levels(
                base_nodes, arity, max_level - levels_per_pass, levels_per_pass
            ),
            "tree-nodes",
            "max(node.level)",
            f"count_if({is_pending})",
        )
        layers.append(layer.where(f"NOT ({is_pending})"))
        if not pending_count:
            return _Forest(union_by_name(layers), height or 0)
        base_nodes = layer.where(is_pending).select(
            "node.tree", "node.position", "group_size", "digest", "label"
        )


def _build_levels(
    base_nodes: DataFrame, arity: int, base_level: int, num_levels: int
) -> DataFrame:
    """Build the nodes at `base_level` and up to `num_levels` levels above it, per block of consecutive nodes."""
    children_sql = f"array_join(slice(below, run * {arity} + 1, {arity}), '')"
    parent_digests_sql = let(
        f"transform(sequence(0, int((size(below) - 1) DIV {arity})), run -> sha2({children_sql}, 256))",
        below="element_at(rows, -1)",
    )
    # Number of base nodes in a full subtree, indexed by height above the base level.
    subtree_sizes_sql = (
        f"array({', '.join(f'{arity**height}L' for height in range(num_levels + 1))})"
    )
    append_level_sql = f"(rows, up) -> if(group_size > {subtree_sizes_sql}[up], array_append(rows, {parent_digests_sql}), rows)"
    first_sibling_sql = f"nth - nth % {arity} + 1"
    child_index_sql = f"nth % {arity}"
    node_sql = f"""struct(
        up, nth, digest, if(up = 0, members[nth].label, NULL) AS label,
        struct(
            unhex(array_join(slice(row, {first_sibling_sql}, {child_index_sql}), '')) AS before,
            unhex(array_join(slice(row, nth + 2, {arity - 1} - {child_index_sql}), '')) AS after
        ) AS step
    )"""
    level_digests_sql = f"aggregate(sequence(0, {num_levels - 1}), array(members.digest), {append_level_sql})"
    parent_address_sql = f"struct(tree, {base_level + 1} + up, position DIV {arity})"
    return (
        base_nodes.groupBy(
            "tree", "group_size", expr(f"position DIV {arity**num_levels} AS block")
        )
        .agg(
            expr("sort_array(collect_list(struct(position, digest, label))) AS members")
        )
        .selectExpr(
            "tree",
            "group_size",
            "block",
            f"inline(flatten(transform({level_digests_sql}, (row, up) -> transform(row, (digest, nth) -> {node_sql}))))",
        )
        .withColumns(
            {
                "position": expr(
                    f"block * {subtree_sizes_sql}[{num_levels} - up] + nth"
                ),
                "group_size": expr(f"(group_size - 1) DIV {subtree_sizes_sql}[up] + 1"),
            }
        )
        .selectExpr(
            f"cast(struct(tree, {base_level} + up, position) AS {_NODE_ADDRESS_SCHEMA}) AS node",
            f"cast(if(group_size > 1, {parent_address_sql}, NULL) AS {_NODE_ADDRESS_SCHEMA}) AS parent",
            "group_size",
            "digest",
            "label",
            "step",
        )
    )


def _init_ancestor_pointers(group_nodes: DataFrame, top_nodes: DataFrame) -> DataFrame:
    """Initialize each node's `proof` to its siblings and its `ancestor` pointer to its parent.

    A subroot keeps its address in the group tree but takes its parent and siblings from the top-level tree.
    """
    is_leaf = "node.level = 0"
    node_columns = "node", "label AS doc_id", f"if({is_leaf}, digest, NULL) AS leaf"
    group_pointers = group_nodes.where("parent IS NOT NULL").selectExpr(
        *node_columns, "parent AS ancestor", "array(step) AS proof"
    )
    top_pointers = top_nodes.selectExpr(
        "coalesce(label, node) AS node",
        "parent AS ancestor",
        "if(parent IS NULL, array(), array(step)) AS proof",
        f"if({is_leaf}, digest, NULL) AS subroot",
        "if(parent IS NULL, digest, NULL) AS root",
        "true AS in_top",
    )
    singleton_leaves = group_nodes.where(f"parent IS NULL AND {is_leaf}").selectExpr(
        *node_columns
    )
    return union_by_name(
        [
            group_pointers.withColumn("in_top", lit(False)),
            top_pointers.join(singleton_leaves, "node", "left"),
        ]
    )


def _run_pointer_jumping(nodes: DataFrame, path_length: int, arity: int) -> DataFrame:
    """Assemble the proofs by doubling the pointer distance until every pointer is past the root.

    Leaves only point to levels that are multiples of the distance, so other nodes are pruned and the
    joins process few rows beyond the leaves. All top-level tree nodes are retained, because group
    trees of different heights reach that tree at different offsets. The few ancestors near the root
    are hot keys, so the join is broadcast while their measured size is small and salted otherwise.
    """

    def is_target_sql(distance: int) -> str:
        return f"in_top OR node.level % {2 * distance} = {distance}"

    propagated_columns = ("ancestor", "proof", "subroot", "root")
    row_bytes_sql = (
        f"2 * octet_length(node.tree) + {_DIGEST_BYTES} * (8 + {arity} * size(proof))"
    )
    distance, target_bytes = 1, None
    while True:
        targets = nodes.where(is_target_sql(distance)).select(
            col("node").alias("ancestor"), struct(*propagated_columns).alias("onward")
        )
        active_nodes = nodes.where(f"in_top OR node.level % {2 * distance} = 0")
        updated_nodes = salted_lookup(
            active_nodes.where("ancestor IS NOT NULL"),
            targets,
            "ancestor",
            "inner",
            spread_by="node",
            details_size=target_bytes,
        ).withColumns(
            {
                "ancestor": col("onward.ancestor"),
                "proof": concat("proof", "onward.proof"),
                "subroot": coalesce("subroot", "onward.subroot"),
                "root": col("onward.root"),
            }
        )
        distance *= 2
        nodes, (target_bytes,) = stage_with_metrics(
            active_nodes.where("ancestor IS NULL").unionByName(
                updated_nodes.drop("onward")
            ),
            "proof-segments",
            f"zeroifnull(sum(if({is_target_sql(distance)}, {row_bytes_sql}, 0)))",
        )
        if distance >= path_length:
            return nodes.where("leaf IS NOT NULL").select(
                "doc_id", "leaf", "subroot", "root", "proof"
            )
