"""Identity resolution: stitch lead, customer, email and device identifiers into persons.

Identifiers in the same link record belong to one person, as do all transitively connected ones. An
*identity map* has one row per `kind` and `identifier` with its `person_key` and `person_size`. The
key is the person's smallest `kind:identifier`, so it doesn't depend on how the map was built.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
)

from leadloom.operators.components import connected_components, relabel_edges
from leadloom.operators.joins import lookup, salted_lookup
from leadloom.operators.profiles import (
    merge_totals_exprs,
    aggregate_purchases,
    to_profiles,
)
from leadloom.session import materialize

# SQL expression that extracts each kind of identifier from a link record.
_IDENTIFIERS = {
    "lead": "lead_id",
    "customer": "customer_id",
    "email": "lower(trim(email))",
    "device": "device_id",
}
ALL_KINDS = tuple(_IDENTIFIERS)
# Households and offices share devices, so a device doesn't prove that two accounts belong to the same buyer.
PERSONAL_KINDS = ("lead", "customer", "email")


def _node_key() -> Column:
    return concat_ws(":", "kind", "identifier")


def _build_edges(links: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Build edges from each link record's first identifier to the others. A single identifier gets a self-loop."""
    node_exprs = (
        expr(
            f"if(trim({_IDENTIFIERS[kind]}) != '', '{kind}:' || {_IDENTIFIERS[kind]}, NULL)"
        )
        for kind in kinds
    )
    return (
        links.select(array_compact(array(*node_exprs)).alias("seen"))
        .selectExpr("seen", "posexplode(seen) AS (position, b)")
        .where("position > 0 OR size(seen) = 1")
        .selectExpr("seen[0] AS a", "b")
    )


def _to_identity_map(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "substring_index(node, ':', 1) AS kind",
        "substring(node, instr(node, ':') + 1) AS identifier",
        "person_key",
        "person_size",
    )


def _with_person_keys(nodes: DataFrame) -> DataFrame:
    """Add `person_key` and `person_size` to a DataFrame with `node`, `component` and `identifiers` columns."""
    nodes = materialize(nodes)
    persons = nodes.groupBy("component").agg(
        F.min("node").alias("person_key"), F.sum("identifiers").alias("person_size")
    )
    return salted_lookup(nodes, persons, "component", spread_by="node")


def stitch(links: DataFrame, kinds: Sequence[str] = ALL_KINDS) -> DataFrame:
    """Build an identity map from link records. Emails are trimmed and lowercased; blanks are ignored."""
    return _to_identity_map(
        _with_person_keys(
            connected_components(_build_edges(links, kinds)).withColumn(
                "identifiers", lit(1)
            )
        )
    )


def extend_map(
    identity_map: DataFrame, links: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Incrementally merge new link records into an identity map, with the same result as a full rebuild.

    Each existing person is contracted to a single node (`party`), and each new identifier is its own
    node. The size of the connected components graph therefore depends only on the new links.
    """
    existing_nodes = identity_map.select(
        _node_key().alias("node"), "person_key", "person_size"
    )
    edges = materialize(_build_edges(links, kinds).distinct())
    node_mapping = materialize(
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .join(existing_nodes, "node", "left")
        .selectExpr(
            "node",
            "coalesce(person_key, node) AS party",
            "coalesce(person_size, 1) AS identifiers",
            "person_key IS NULL AS is_new",
        )
    )
    contracted_nodes = node_mapping.selectExpr(
        "party AS node", "identifiers", "is_new"
    ).distinct()
    merged = _with_person_keys(
        connected_components(relabel_edges(edges, node_mapping, "party")).join(
            contracted_nodes, "node"
        )
    )

    person_updates = merged.where("NOT is_new").selectExpr(
        "node AS person_key", "person_key AS new_key", "person_size AS new_size"
    )
    updated_map = salted_lookup(
        identity_map, person_updates, "person_key", spread_by="identifier"
    ).selectExpr(
        "kind",
        "identifier",
        "coalesce(new_key, person_key) AS person_key",
        "coalesce(new_size, person_size) AS person_size",
    )
    return updated_map.unionByName(_to_identity_map(merged.where("is_new")))


def diff_identity_maps(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Map each person in `old_map` to its new key and size, with the number of old persons merged into that key."""
    # A person's key is one of its identifiers, so that row is enough to find the person in the new map.
    key_mapping = (
        old_map.where(_node_key() == col("person_key"))
        .selectExpr(
            "kind",
            "identifier",
            "person_key AS old_person_key",
            "person_size AS old_size",
        )
        .join(new_map, ["kind", "identifier"])
        .selectExpr(
            "old_person_key",
            "old_size",
            "person_key AS new_person_key",
            "person_size AS new_size",
        )
    )
    merge_counts = key_mapping.groupBy("new_person_key").agg(
        count("*").alias("merged_persons")
    )
    return lookup(key_mapping, merge_counts, "new_person_key").select(
        *key_mapping.columns, "merged_persons"
    )


def build_person_profiles(
    purchases: DataFrame,
    links: DataFrame,
    reference_time: datetime,
    kinds: Sequence[str] = PERSONAL_KINDS,
) -> DataFrame:
    """Build one RFM profile per person by combining linked customer accounts, counted in `accounts`.

    `person_id` is the smallest of the person's customer ids that has purchases.
    """
    account_totals = aggregate_purchases(purchases).withColumn(
        "node", expr("'customer:' || customer_id")
    )
    customer_components = connected_components(_build_edges(links, kinds)).where(
        "startswith(node, 'customer:')"
    )
    person_totals = (
        account_totals.join(customer_components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min("customer_id").alias("person_id"),
            count("*").alias("accounts"),
            *merge_totals_exprs(),
        )
    )
    return to_profiles(person_totals, reference_time).select(
        "person_id", "accounts", "recency", "frequency", "monetary"
    )
