"""Tests for connected components and identity maps. All identifiers are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from leadloom.jobs.identity import (
    IDENTITY_MAP_TABLE,
    build_identity_map,
    update_identity_map,
)
from leadloom.operators import components
from leadloom.operators.components import connected_components
from leadloom.operators.identity import extend_map, stitch
from leadloom.operators.joins import BROADCAST_BYTES_SETTING
from leadloom.plans import persons_sql
from leadloom.sources.inputs import read_table
from leadloom.sources.tables import TableSet
from tests.builders import make_df
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def compute_reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("partitions, least_passes", [(1, 1), (24, 3)])
def test_components_match_reference_for_chain_star_and_random_graphs(
    spark, like_a_cluster, partitions, least_passes
):
    rng = random.Random(3)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(400)] + [
        ("hub", f"spoke{i}") for i in range(300)
    ]
    edges += [
        (f"n{rng.randrange(500)}", f"n{rng.randrange(500)}") for _ in range(250)
    ] + [("alone", "alone")]
    components_df = connected_components(
        make_df(spark, "a string, b string", edges).repartition(partitions)
    )
    assert any(
        f"/pass-{least_passes - 1}/" in path for path in components_df.inputFiles()
    )
    labels = components_df.toPandas()
    assert labels.node.is_unique
    assert {
        frozenset(nodes) for _, nodes in labels.groupby("component").node
    } == compute_reference_components(edges)


def test_broadcasts_only_passes_below_size_threshold(spark, like_a_cluster):
    chain = spark.range(2000).selectExpr("id AS a", "id + 1 AS b").repartition(24)
    with settings(spark, {BROADCAST_BYTES_SETTING: "20000"}):
        labels = connected_components(chain)
    assert "BroadcastHashJoin" in get_physical_plan(
        labels
    ) and "SortMergeJoin" in get_physical_plan(labels)
    assert collect_sorted_rows(labels.groupBy("component").count(), "count") == [
        (2001,)
    ]


@pytest.mark.parametrize("length", [10, 1000])
def test_task_edge_buffer_is_bounded_regardless_of_identifier_length(length):
    priorities = np.arange(1000)
    nodes = pa.array([str(priority).zfill(length) for priority in priorities])
    batch = pa.record_batch(
        {
            "a": nodes[:-1],
            "b": nodes[1:],
            "a_draw": priorities[:-1],
            "b_draw": priorities[1:],
        }
    )
    batches = iter([batch] * 1000)
    assert set(next(components._roots_by_block(batches))["root"].to_pylist()) == {
        nodes[0].as_py()
    }
    assert (1000 - len(list(batches))) * batch.nbytes < 8 * 2**20


@pytest.mark.parametrize(
    "lengths", [[30] * 300_000, [5000] * 2000 + [10] * 8000], ids=["many", "long"]
)
def test_large_batch_is_merged_in_bounded_blocks_without_dropping_edges(lengths):
    a, b = (
        [f"{prefix}{i}".zfill(length) for i, length in enumerate(lengths)]
        for prefix in "ab"
    )
    priorities = 2 * np.arange(len(lengths))
    batch = pa.record_batch(
        {"a": a, "b": b, "a_draw": priorities, "b_draw": priorities + 1}
    )
    blocks = list(components._roots_by_block(iter([batch])))
    assert max(block["node"].nbytes for block in blocks) < 8 * 2**20
    roots = pa.Table.from_batches(blocks).to_pydict()
    assert sorted(zip(roots["node"], roots["root"])) == sorted(zip(a + b, a + a))


def test_merged_block_is_freed_before_reading_next_block():
    allocated_bytes = []

    def generate_batches():
        for _ in range(30):
            allocated_bytes.append(pa.total_allocated_bytes())
            nodes = pa.array([str(i).zfill(100) for i in range(2000)])
            priorities = np.arange(2000)
            yield pa.record_batch(
                {
                    "a": nodes[:-1],
                    "b": nodes[1:],
                    "a_draw": priorities[:-1],
                    "b_draw": priorities[1:],
                }
            )
            del nodes

    first_block_end, *_ = map(
        lambda roots: len(allocated_bytes),
        components._roots_by_block(generate_batches()),
    )
    assert allocated_bytes[first_block_end] <= allocated_bytes[1]


def test_update_uses_bounded_blocks_and_connects_chain_across_blocks(
    spark, monkeypatch
):
    original_roots_by_block = components._roots_by_block
    max_block_bytes = 8 * 2**20

    def enforce_block_size_limit(batches):
        for roots in original_roots_by_block(batches):
            if roots["node"].nbytes > max_block_bytes:
                raise MemoryError("A block holds too many identifiers")
            yield roots

    id_exprs = (
        "lpad(string(id div 2), 1000, 'l') AS lead_id",
        "lpad(string((id + 1) div 2), 1000, 'd') AS device_id",
    )
    chain = spark.range(12_000, numPartitions=1).selectExpr("id", *id_exprs)
    id_types = ["lead", "device"]
    existing_map = stitch(chain.where("id % 100 = 0"), id_types)
    monkeypatch.setattr(components, "_roots_by_block", enforce_block_size_limit)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        },
    ):
        persons = (
            extend_map(existing_map, chain, id_types)
            .groupBy("person_key", "person_size")
            .count()
        )
        assert collect_sorted_rows(persons, "person_size", "count") == [
            (12_001, 12_001)
        ]


def test_update_reports_merges_and_new_keys(spark, tmp_path):
    schema = "lead_id string, customer_id string, email string, device_id string"
    initial_links = [
        ("L1", None, " Ann@Mail.example ", None),
        ("L2", None, None, "D"),
        ("L3", None, "", " "),
        ("L4", None, None, None),
    ]
    new_links = [
        (None, None, "ann@mail.example", "D"),
        ("L3", "U1", None, None),
        ("L5", "L4", None, None),
    ]
    build_identity_map(make_df(spark, schema, initial_links), str(tmp_path))
    assert collect_sorted_rows(
        update_identity_map(make_df(spark, schema, new_links), str(tmp_path))
    ) == [
        ("device:D", 2, "device:D", 4, 2),
        ("email:ann@mail.example", 2, "device:D", 4, 2),
        ("lead:L3", 1, "customer:U1", 2, 1),
        ("lead:L4", 1, "lead:L4", 1, 1),
    ]


def test_overlapping_incremental_updates_match_full_rebuild(
    spark, small_tables, tmp_path
):
    links = read_table(spark, small_tables, "identity_links")
    build_identity_map(links.where("pmod(hash(link_id), 3) = 0"), str(tmp_path))
    update_identity_map(links.where("pmod(hash(link_id), 3) = 1"), str(tmp_path))
    update_identity_map(links.where("pmod(hash(link_id), 3) > 0"), str(tmp_path))
    assert_matches_sql(
        TableSet(spark, tmp_path).read(IDENTITY_MAP_TABLE),
        small_tables,
        persons_sql.IDENTITY_MAP,
    )
