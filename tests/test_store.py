"""Tests for store writes and queries. All records are synthetic."""

import json
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from leadloom.sources.feeds import LEAD_FEED, ParsedFeed
from leadloom.sources.keyed import BUCKETS_SETTING
from leadloom.sources.store import QUARANTINE_TABLE, Store
from tests.builders import NAN, make_event_rows, make_feed_rows, make_df
from tests.support import get_physical_plan, collect_sorted_rows, settings

CAMPAIGN = {"campaign_id": "C1", "name": "Alpha", "channel": "email"}
LEAD = {"lead_id": "L1", "campaign_id": "C1", "created_at": "2024-01-05"}
EVENT = {"lead_id": "L1", "event_type": "page_view", "occurred_at": "2024-01-05"}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_reopening_preserves_rows_without_new_commit(spark, store, tmp_path):
    store.upsert_campaigns([CAMPAIGN])
    commits = sorted((tmp_path / "_manifests").iterdir())
    assert Store(spark, str(tmp_path)).table("campaigns").count() == 1
    assert sorted((tmp_path / "_manifests").iterdir()) == commits


def test_upsert_replaces_entire_row_with_latest_record(store):
    assert (
        store.upsert_campaigns(
            [
                {**CAMPAIGN, "spend": 1},
                {**CAMPAIGN, "spend": 2, "budget": 9, "end_date": date(2024, 5, 1)},
            ]
        )
        == 2
    )
    assert collect_sorted_rows(store.table("campaigns")) == [
        ("C1", "Alpha", "email", "", "2024-05-01", 9, 2)
    ]
    store.upsert_campaigns([{**CAMPAIGN, "spend": None}])
    assert collect_sorted_rows(store.table("campaigns")) == [
        ("C1", "Alpha", "email", "", "", 0, None)
    ]


def test_upsert_leads_applies_defaults_casts_flag_and_keeps_all_null_ids(store):
    null_id_lead = {**LEAD, "lead_id": None, "converted": np.True_, "deal_value": NAN}
    store.upsert_leads([LEAD, null_id_lead, null_id_lead])
    store.upsert_leads([null_id_lead])
    assert collect_sorted_rows(store.table("leads")) == [
        *[(None, "C1", "2024-01-05", "new", 1, None, None)] * 3,
        ("L1", "C1", "2024-01-05", "new", 0, None, 0),
    ]


def test_invalid_record_rejects_entire_batch(store):
    with pytest.raises(ValueError, match="Record 1 .* channel"):
        store.upsert_campaigns([CAMPAIGN, {"campaign_id": "C2", "name": "Beta"}])
    with pytest.raises(ValueError, match="bad_converted"):
        store.upsert_leads([{**LEAD, "converted": "yes"}])
    assert store.upsert_leads([]) == 0
    assert store.table("campaigns").isEmpty() and store.table("leads").isEmpty()


def test_append_events_assigns_consecutive_ids_and_keeps_duplicates(spark, store):
    assert store.append_events([EVENT, EVENT]) == 2
    store.append_events(
        [{**EVENT, "metadata": value} for value in ({"a": None}, None, "note")]
    )
    stored = [
        (event_id, json.loads(metadata))
        for event_id, metadata in collect_sorted_rows(
            store.table("lead_events"), "id", "metadata"
        )
    ]
    assert stored == [(1, {}), (2, {}), (3, {"a": None}), (4, None), (5, "note")]

    store.replace_tables(
        {
            "lead_events": make_df(
                spark, "lead_events", make_event_rows(("L1", "x", ""), first_id=70)
            )
        }
    )
    store.append_events([EVENT])
    assert collect_sorted_rows(store.table("lead_events"), "id") == [(70,), (71,)]


def test_order_dependent_dataframe_writes_require_order_col(spark, store):
    schema = "lead_id string, campaign_id string, created_at date, converted boolean, n bigint"
    duplicates_df = make_df(
        spark,
        schema,
        [("L1", "C2", date(2024, 1, 5), True, 2), ("L1", "C1", None, False, 1)],
    )
    with pytest.raises(ValueError, match="comes twice"):
        store.upsert_leads(duplicates_df)
    with pytest.raises(ValueError, match="created_at"):
        store.upsert_leads(duplicates_df.drop("created_at"), order_col="n")
    with pytest.raises(ValueError, match="converted is unreadable"):
        store.upsert_leads(
            duplicates_df.withColumn("converted", duplicates_df.campaign_id),
            order_col="n",
        )
    assert store.upsert_leads(duplicates_df, order_col="n") == 2
    assert collect_sorted_rows(store.table("leads")) == [
        ("L1", "C2", "2024-01-05", "new", 1, None, 0)
    ]

    events = duplicates_df.selectExpr(
        "lead_id",
        "'x' AS event_type",
        "'' AS occurred_at",
        "struct(campaign_id, created_at) AS metadata",
        "n",
    )
    with pytest.raises(ValueError, match="order_col"):
        store.append_events(events)
    store.append_events(events, order_col="n")
    assert collect_sorted_rows(store.table("lead_events"), "id", "metadata")[0] == (
        1,
        '{"campaign_id":"C1","created_at":null}',
    )


def test_feed_quarantines_invalid_batches_and_ignores_stale_updates(spark, store):
    older_rows = make_feed_rows([{**LEAD, "stage": "mql"}, {**LEAD, "lead_id": "L2"}])
    newer_rows = make_feed_rows(
        [{**LEAD, "stage": "sql"}, {**LEAD, "stage": "won"}],
        [{**LEAD, "stage": "lost"}, '{"lead_'],
        first_seq=50,
    )
    assert store.apply_feed("lead_feed", make_df(spark, "lead_feed", newer_rows)) == 2
    assert store.apply_feed("lead_feed", make_df(spark, "lead_feed", older_rows)) == 2
    assert collect_sorted_rows(store.table("leads"), "lead_id", "stage") == [
        ("L1", "won"),
        ("L2", "new"),
    ]
    assert collect_sorted_rows(
        store.tables.read(QUARANTINE_TABLE), "seq", "payload", "reason"
    ) == [(52, newer_rows[2][3], None), (53, '{"lead_', "not_an_object")]


def test_direct_upsert_supersedes_streamed_record(spark, store):
    records = make_feed_rows(
        [{**LEAD, "stage": "mql"}, {**LEAD, "lead_id": "L2"}, {**LEAD, "lead_id": None}]
    )
    store.commit(
        [store.prepare(ParsedFeed(LEAD_FEED, make_df(spark, "lead_feed", records)))]
    )
    store.upsert_leads([{**LEAD, "stage": "won"}])
    assert collect_sorted_rows(store.table("leads"), "lead_id", "stage") == [
        (None, "new"),
        ("L1", "won"),
        ("L2", "new"),
    ]


def test_bound_parameters_prevent_sql_injection(spark, store):
    injection = "x' OR '1' = '1"
    store.upsert_leads(
        [{**LEAD, "stage": "won"}, {**LEAD, "lead_id": "L2", "stage": injection}]
    )
    assert collect_sorted_rows(
        store.sql("SELECT lead_id FROM leads WHERE stage = ?", ("won",))
    ) == [("L1",)]
    assert collect_sorted_rows(
        store.sql(
            "SELECT lead_id FROM leads WHERE stage = :stage", {"stage": injection}
        )
    ) == [("L2",)]
    for value in (
        "'; DROP VIEW leads; --",
        "\\' OR true --",
        "?",
        ":stage",
        "${spark.master}",
    ):
        assert collect_sorted_rows(
            store.sql("SELECT ?, count(*) FROM leads WHERE stage = ?", [value, value])
        ) == [(value, 0)]
    store.register_views(prefix="crm_")
    assert spark.sql("SELECT * FROM crm_leads").count() == 2


@pytest.mark.parametrize(
    "tail", [',"x":2', "}]junk", '},{"y":1', "]}", ',{"y":1}', '],"flaw":null,"x":[{}']
)
def test_trailing_content_after_valid_json_rejects_batch(spark, tail):
    parsed_feed = ParsedFeed(
        LEAD_FEED,
        make_df(spark, "lead_feed", make_feed_rows([LEAD, json.dumps(LEAD) + tail])),
    )
    assert parsed_feed.written == 0 and collect_sorted_rows(
        parsed_feed.refused, "reason"
    ) == [(None,), ("not_an_object",)]


def test_extreme_flags_are_truncated_or_rejected_and_overflowing_amounts_are_null(
    spark,
):
    values = [
        "1e30",
        "0.99999999999999999999",
        "-1.5e1",
        '"99999999999999999999"',
        "true",
        str(2**63),
        str(-(2**63)),
    ]
    batches = [
        [f'{json.dumps(LEAD)[:-1]}, "converted": {value}, "deal_value": "1e999"}}']
        for value in values
    ]
    parsed_feed = ParsedFeed(
        LEAD_FEED, make_df(spark, "lead_feed", make_feed_rows(*batches))
    )
    assert collect_sorted_rows(
        parsed_feed.accepted, "seq", "converted", "deal_value"
    ) == [(2, 0, None), (3, -15, None), (5, 1, None), (7, -(2**63), None)]
    assert collect_sorted_rows(parsed_feed.refused, "seq", "reason") == [
        (seq, "bad_converted") for seq in (1, 4, 6)
    ]


def test_single_record_upsert_reads_and_rewrites_one_bucket(spark, store, tmp_path):
    with settings(spark, {BUCKETS_SETTING: "10"}):
        store.upsert_leads([{**LEAD, "lead_id": f"L{i}"} for i in range(200)])
    buckets = store.tables.folders("leads")
    files = set(tmp_path.rglob("*.parquet"))
    store.upsert_leads([{**LEAD, "stage": "won"}])
    assert (
        len(buckets) == 10
        and len(set(buckets) - set(store.tables.folders("leads"))) == 1
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files
        )
        < 40
    )

    write = store.prepare(
        ParsedFeed(
            LEAD_FEED,
            make_df(spark, "lead_feed", make_feed_rows([{**LEAD, "lead_id": "L2"}])),
        )
    )
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(
        write.changes["leads"].rows
    )
    assert "InMemoryFileIndex(10 paths)" in get_physical_plan(store.table("leads"))
    assert (
        len(
            [
                file
                for file in write.changes["leads"].rows.inputFiles()
                if "/leads/" in file
            ]
        )
        == 1
    )
    assert collect_sorted_rows(store.table("leads").groupBy("stage").count()) == [
        ("new", 199),
        ("won", 1),
    ]


def test_compaction_resizes_buckets_distributes_null_ids_and_preserves_rows(
    spark, store
):
    with settings(spark, {BUCKETS_SETTING: "2"}):
        store.upsert_leads(
            [{**LEAD, "lead_id": None, "deal_value": i} for i in range(60)]
        )
    for _ in range(2):
        store.append_events([EVENT])
    rows_before = {
        name: collect_sorted_rows(df) for name, df in store.snapshot().items()
    }
    with settings(spark, {BUCKETS_SETTING: "5"}):
        store.compact()
    assert [len(store.tables.folders(name)) for name in ("leads", "lead_events")] == [
        5,
        1,
    ]
    assert {
        name: collect_sorted_rows(df) for name, df in store.snapshot().items()
    } == rows_before


def test_open_store_reads_and_preserves_commits_from_another_instance(
    spark, store, tmp_path
):
    other_store = Store(spark, str(tmp_path))
    before_df = other_store.sql("SELECT campaign_id FROM campaigns")
    store.upsert_campaigns([CAMPAIGN])
    assert (
        collect_sorted_rows(other_store.sql("SELECT campaign_id FROM campaigns"))
        == [("C1",)]
        and before_df.isEmpty()
    )
    other_store.upsert_campaigns([{**CAMPAIGN, "campaign_id": "C2"}])
    assert store.table("campaigns").count() == 2


def test_commit_detects_write_conflict_after_intervening_read(spark, store, tmp_path):
    write = store.prepare(
        ParsedFeed(LEAD_FEED, make_df(spark, "lead_feed", make_feed_rows([LEAD])))
    )
    Store(spark, str(tmp_path)).upsert_leads([{**LEAD, "stage": "won"}])
    assert store.table("leads").count() == 1
    with pytest.raises(FileExistsError):
        store.commit([write])
