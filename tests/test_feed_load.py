"""Tests for incremental feed loading across multiple runs."""

from datetime import datetime

import pytest

from leadloom.jobs.feed_load import load_feeds
from leadloom.plans import store_sql
from leadloom.sources.feeds import FEEDS
from leadloom.sources.files import Folder
from leadloom.sources.inputs import read_table
from leadloom.sources.store import TABLE_KEYS, Store
from tests.builders import make_df
from tests.support import assert_matches_sql, collect_sorted_rows


def test_load_resumed_after_cutoff_and_crash_matches_uninterrupted_load(
    spark, awkward, tmp_path, monkeypatch
):
    path = str(tmp_path)
    feeds = {name: read_table(spark, awkward, name) for name in FEEDS}
    first_audit = collect_sorted_rows(
        load_feeds(
            Store(spark, path).start_from(awkward, *TABLE_KEYS),
            feeds,
            until=datetime(2025, 1, 9),
        )
    )
    row_counts = {name: Store(spark, path).table(name).count() for name in TABLE_KEYS}
    assert len(first_audit) == 3 * 8

    def fail_commit(*_):
        raise OSError("power lost after the data was written")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", fail_commit)
        load_feeds(Store(spark, path), feeds)
    assert {
        name: Store(spark, path).table(name).count() for name in TABLE_KEYS
    } == row_counts

    store = Store(spark, path)
    assert_matches_sql(load_feeds(store, feeds), awkward, store_sql.LOAD_AUDIT)
    assert_matches_sql(store.table("campaigns"), awkward, store_sql.MERGED_CAMPAIGNS)
    assert_matches_sql(store.table("leads"), awkward, store_sql.MERGED_LEADS)
    full_log_sql = f"SELECT * EXCLUDE (metadata_keys) FROM ({store_sql.EXTENDED_LOG})"
    assert_matches_sql(
        store.table("lead_events"), awkward, full_log_sql, json_columns=["metadata"]
    )

    files = sorted(tmp_path.rglob("*"))
    load_feeds(Store(spark, path), feeds)
    assert sorted(tmp_path.rglob("*")) == files


def test_cutoff_does_not_split_interleaved_batches(spark, tmp_path):
    batch_and_day_by_seq = {
        1: (1, 1),
        2: (2, 1),
        3: (3, 1),
        4: (2, 1),
        5: (4, 9),
        6: (3, 1),
    }
    records = [
        (
            seq,
            batch,
            datetime(2025, 1, day),
            f'{{"lead_id": "L{seq}", "event_type": "x", "occurred_at": null}}',
        )
        for seq, (batch, day) in batch_and_day_by_seq.items()
    ]
    store = Store(spark, str(tmp_path))
    feeds = {"event_feed": make_df(spark, "event_feed", records)}
    load_feeds(store, feeds, until=datetime(2025, 1, 5))
    assert collect_sorted_rows(store.table("lead_events"), "lead_id") == [("L1",)]
    load_feeds(store, feeds)
    assert collect_sorted_rows(store.table("lead_events"), "id", "lead_id") == [
        (seq, f"L{seq}") for seq in batch_and_day_by_seq
    ]
