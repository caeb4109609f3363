"""Streaming results must match batch results regardless of micro-batch boundaries, restarts or crashes."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from leadloom.jobs.feed_load import load_feeds
from leadloom.plans import campaigns_sql, store_sql, streams_sql
from leadloom.plans.shared import REFERENCE_TIME, cast_decimals_to_double
from leadloom.sources.inputs import read_table, read_tables, stream_table
from leadloom.sources.store import QUARANTINE_TABLE, Store
from leadloom.sources.tables import TableSet
from leadloom.streaming.aggregates import (
    DailyActiveLeads,
    HourlyEmailHealth,
    LiveCustomerTotals,
)
from leadloom.streaming.clicks import SendClickMatches
from leadloom.streaming.feeds import (
    EventAppender,
    LiveCampaignRoi,
    LiveFunnel,
    stream_feeds,
)
from leadloom.streaming.follow_ups import OverdueFollowUps
from leadloom.streaming.sessions import LeadSessions
from tests.builders import (
    make_edge_case_tables,
    make_event_rows,
    make_feed_rows,
    make_df,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted_rows, fetch_sql_rows


def random_thirds(name):
    """Randomly split a table's rows into three chunks, ignoring event time and keeping feed batches intact."""
    rng = random.Random(5)
    chunks = ([], [], [])
    chunk_by_key = {}
    for index, row in enumerate(make_edge_case_tables(seed=7)[name]):
        chunks[
            chunk_by_key.setdefault(
                row[1] if name.endswith("_feed") else index, rng.randrange(3)
            )
        ].append(row)
    return chunks


def run_until_crash(job, source, after_commit):
    """Run the job and inject a failure into its next micro-batch, before Spark checkpoints it as complete."""
    original_apply = job.apply

    def failing_apply(batch, progress):
        if after_commit:
            original_apply(batch, progress)
        raise RuntimeError("power lost")

    job.apply = failing_apply
    with pytest.raises(StreamingQueryException, match="power lost"):
        job.catch_up(source)


def run_with_crashes(job_factory, source_factory, landing_dir, *table_names):
    """Ingest the input in three chunks, crashing after the second chunk's commit and before the third's."""
    chunks = [
        dict(zip(table_names, parts, strict=True))
        for parts in zip(*map(random_thirds, table_names), strict=True)
    ]
    write_tables(landing_dir, chunks[0])
    job_factory().catch_up(source_factory())
    for chunk, after_commit in zip(chunks[1:], (True, False), strict=True):
        write_tables(landing_dir, chunk)
        run_until_crash(job_factory(), source_factory(), after_commit)
        job_factory().catch_up(source_factory())
    return job_factory()


@pytest.fixture
def run_on_table(spark, tmp_path):
    def run(name, job_class, *job_args):
        landing_dir = tmp_path / "in"
        return run_with_crashes(
            lambda: job_class(TableSet(spark, tmp_path / "out"), *job_args),
            lambda: stream_table(spark, str(landing_dir), name),
            landing_dir,
            name,
        )

    return run


@pytest.fixture
def run_on_feeds(spark, awkward, tmp_path):
    def run(job_class):
        landing_dir = tmp_path / "in"
        store_path = str(tmp_path / "store")
        Store(spark, store_path).start_from(
            awkward, "campaigns", "leads", "lead_events"
        )
        return run_with_crashes(
            lambda: job_class(Store(spark, store_path)),
            lambda: stream_feeds(spark, str(landing_dir), job_class.feeds),
            landing_dir,
            *job_class.feeds,
        )

    return run


def test_hourly_email_health(run_on_table, awkward):
    assert_matches_sql(
        run_on_table("lead_events", HourlyEmailHealth).read(),
        awkward,
        streams_sql.HOURLY_EMAIL_HEALTH,
    )


def test_daily_active_leads(spark, run_on_table, awkward):
    job = run_on_table(
        "lead_events",
        DailyActiveLeads,
        *read_tables(spark, awkward, "campaigns", "leads"),
    )
    assert_matches_sql(job.read(), awkward, streams_sql.DAILY_ACTIVE_BY_CHANNEL)


def test_customer_profiles(run_on_table, awkward):
    profiles = run_on_table("customer_transactions", LiveCustomerTotals).profiles(
        REFERENCE_TIME
    )
    assert_matches_sql(
        cast_decimals_to_double(profiles),
        awkward,
        streams_sql.PROFILES_WITH_LAST_PURCHASE,
    )


def test_sessions(run_on_table, awkward):
    assert_matches_sql(
        run_on_table("lead_events", LeadSessions).read(), awkward, streams_sql.SESSIONS
    )


def test_send_click_matches(run_on_table, awkward):
    assert_matches_sql(
        run_on_table("lead_events", SendClickMatches).read(),
        awkward,
        streams_sql.SEND_CLICK_MATCHES,
    )


def test_overdue_follow_ups(spark, run_on_table, awkward):
    job = run_on_table(
        "lead_events", OverdueFollowUps, read_table(spark, awkward, "flow_rules")
    )
    assert_matches_sql(job.read(), awkward, streams_sql.OVERDUE_FOLLOW_UPS)


def test_live_funnel(run_on_feeds, awkward):
    job = run_on_feeds(LiveFunnel)
    assert_matches_sql(
        job.read(),
        awkward,
        campaigns_sql.build_funnel_sql(f"({store_sql.MERGED_LEADS})"),
    )
    assert_matches_sql(job.store.table("leads"), awkward, store_sql.MERGED_LEADS)


def test_live_campaign_roi(run_on_feeds, awkward):
    assert_matches_sql(
        run_on_feeds(LiveCampaignRoi).read(), awkward, streams_sql.ROI_AFTER_FEEDS
    )


def test_appended_events(run_on_feeds, awkward):
    job = run_on_feeds(EventAppender)
    assert_matches_sql(
        job.read().drop("id"),
        awkward,
        f"SELECT * EXCLUDE (id) FROM ({store_sql.APPENDED_EVENTS})",
        ["metadata"],
    )
    assert_matches_sql(
        job.read().select("id"),
        awkward,
        f"SELECT id FROM ({store_sql.APPENDED_EVENTS})",
    )
    assert job.read().count() + job.tables.read(QUARANTINE_TABLE).count() == len(
        fetch_sql_rows(awkward, "FROM event_feed")
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes events to the landing directory and runs a job until it has processed them."""

    def ingest_events(job, *events):
        return job.catch_up(
            stream_table(
                spark,
                write_tables(
                    tmp_path / "in", {"lead_events": make_event_rows(*events)}
                ),
                "lead_events",
            )
        )

    return ingest_events


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, deliver, tmp_path
):
    original_conf = spark.conf.getAll
    duplicate_events = [("L1", "email_sent", "2024-01-01")] * 25_000
    assert collect_sorted_rows(
        deliver(
            HourlyEmailHealth(TableSet(spark, tmp_path / "out")), *duplicate_events
        ),
        "sends",
    ) == [(1,)]
    assert list(tmp_path.rglob("*.changelog")) and spark.conf.getAll == original_conf


def test_late_event_merges_two_sessions(spark, deliver, tmp_path):
    job = LeadSessions(TableSet(spark, tmp_path / "out"))
    assert (
        deliver(
            job,
            ("L1", "page_view", "2024-01-01 10:00"),
            ("L1", "form_submit", "2024-01-01 11:00"),
        ).count()
        == 2
    )
    assert deliver(job, ("L1", "sales_call", "2024-01-01 10:30")).count() == 2
    assert collect_sorted_rows(
        deliver(job, ("L1", "page_view", "2024-01-01 10:30")), "events", "has_form"
    ) == [(3, True)]


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_action(
    spark, deliver, tmp_path
):
    job = OverdueFollowUps(
        TableSet(spark, tmp_path / "out"),
        make_df(spark, "flow_rules", [(1, "call", "form_submit", "sales_call", 60)]),
    )
    form_event = ("L1", "form_submit", "2024-01-01 10:00")
    assert (
        deliver(job, form_event, ("L2", "page_view", "2024-01-01 11:00")).count() == 0
    )
    assert deliver(job, ("L1", "sales_call", "2024-01-01 11:01")).count() == 1
    assert deliver(job, (None, "sales_call", "2024-01-01 10:30")).count() == 1
    assert deliver(job, ("L1", "sales_call", "2024-01-01 11:00")).count() == 0
    assert deliver(job, form_event).count() == 0


def test_running_stream_updates_roi_when_lead_changes_campaign(spark, tmp_path):
    def make_lead_feed(campaign_id, seq):
        return make_feed_rows(
            [
                {
                    "lead_id": "L1",
                    "campaign_id": campaign_id,
                    "created_at": "",
                    "deal_value": 30,
                }
            ],
            first_seq=seq,
        )

    def make_campaign_feed(campaign_id, seq):
        return make_feed_rows(
            [{"campaign_id": campaign_id, "name": "", "channel": "seo", "spend": 10}],
            first_seq=seq,
        )

    landing_dir = tmp_path / "in"
    job = LiveCampaignRoi(Store(spark, str(tmp_path / "store")))
    write_tables(
        landing_dir,
        {
            "campaign_feed": make_campaign_feed("A", 1),
            "lead_feed": make_lead_feed("A", 1),
        },
    )
    query = job.start(
        stream_feeds(spark, str(landing_dir), job.feeds), every="1 second"
    )
    try:
        for new_rows, expected in [
            ({}, {"A": 200}),
            ({"lead_feed": make_lead_feed("B", 2)}, {"A": 0}),
            ({"campaign_feed": make_campaign_feed("B", 2)}, {"A": 0, "B": 200}),
        ]:
            write_tables(landing_dir, new_rows)
            query.processAllAvailable()
            assert (
                dict(collect_sorted_rows(job.read(), "campaign_id", "roi_pct"))
                == expected
            )
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_class", "column"), [(LiveFunnel, "count"), (LiveCampaignRoi, "leads")]
)
def test_live_report_includes_rows_written_while_stream_was_stopped(
    spark, tmp_path, job_class, column
):
    def make_lead_records(lead_id, campaign_id):
        return [{"lead_id": lead_id, "campaign_id": campaign_id, "created_at": ""}]

    def run_stream(records, seq):
        landing_dir = write_tables(
            tmp_path / "in",
            {"campaign_feed": [], "lead_feed": make_feed_rows(records, first_seq=seq)},
        )
        return job_class(store).catch_up(
            stream_feeds(spark, landing_dir, job_class.feeds)
        )

    store = Store(spark, str(tmp_path / "store"))
    store.upsert_campaigns(
        [{"campaign_id": name, "name": name, "channel": "seo"} for name in "AB"]
    )
    run_stream(make_lead_records("L1", "A"), seq=1)
    store.upsert_leads(make_lead_records("L2", "B"))
    assert (
        run_stream(make_lead_records("L3", "A"), seq=2).groupBy().sum(column).first()[0]
        == 3
    )


def test_updating_deal_values_leaves_no_rounding_error_in_live_revenue(spark, tmp_path):
    def run_stream(seq, **deal_values):
        leads = [
            {
                "lead_id": lead_id,
                "campaign_id": "A",
                "created_at": "",
                "deal_value": deal_values[lead_id],
            }
            for lead_id in deal_values
        ]
        landing_dir = write_tables(
            tmp_path / "in",
            {"campaign_feed": [], "lead_feed": make_feed_rows(leads, first_seq=seq)},
        )
        return job.catch_up(stream_feeds(spark, landing_dir, job.feeds)).first().revenue

    store = Store(spark, str(tmp_path / "store"))
    store.upsert_campaigns([{"campaign_id": "A", "name": "A", "channel": "seo"}])
    job = LiveCampaignRoi(store)
    assert run_stream(1, small=0.1, large=9e14, outsized=1e300) == 1e300
    assert run_stream(4, large=0, outsized=None) == 0.1


@pytest.mark.parametrize("order", [("load", "stream"), ("stream", "load")])
def test_batch_and_streaming_loads_of_same_feed_store_each_record_once(
    spark, tmp_path, order
):
    store = Store(spark, str(tmp_path / "store"))
    for seq, mode in enumerate(order, start=1):
        record = {
            "lead_id": "L1",
            "event_type": "page_view",
            "occurred_at": "2024-01-01",
        }
        landing_dir = write_tables(
            tmp_path / "in", {"event_feed": make_feed_rows([record], first_seq=seq)}
        )
        if mode == "load":
            load_feeds(
                store, {"event_feed": read_table(spark, landing_dir, "event_feed")}
            )
        else:
            EventAppender(store).catch_up(
                stream_feeds(spark, landing_dir, EventAppender.feeds)
            )
    assert collect_sorted_rows(store.appended_events(), "id", "seq") == [(1, 1), (2, 2)]


def test_restart_fails_when_checkpoint_is_missing(spark, deliver, tmp_path):
    deliver(
        HourlyEmailHealth(TableSet(spark, tmp_path / "out")),
        ("L1", "email_sent", "2024-01-01"),
    )
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        deliver(
            HourlyEmailHealth(TableSet(spark, tmp_path / "copy")),
            ("L2", "email_sent", "2024-01-01"),
        )
