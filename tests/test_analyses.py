"""Check that every analysis expressible in SQL matches its reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from leadloom.plans import (
    activity,
    activity_sql,
    campaigns,
    campaigns_sql,
    customers,
    customers_sql,
    journeys,
    journeys_sql,
    persons,
    persons_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_table,
    get_physical_plan,
    settings,
    connect_duckdb,
)

REFERENCE_SQL = {
    store.store_open: store_sql.STORE_DESCRIPTION,
    store.store_fresh_reads: store_sql.SIZES_AFTER_EACH_FEED,
    store.feed_validation: store_sql.BAD_RECORDS,
    store.feed_redeliveries: store_sql.DUPLICATE_BATCHES,
    store.campaigns_upsert: store_sql.MERGED_CAMPAIGNS,
    store.leads_upsert: store_sql.MERGED_LEADS,
    store.events_append: store_sql.EXTENDED_LOG,
    store.feed_load_restart: store_sql.LOAD_AUDIT,
    store.sql_bound_query: store_sql.LARGE_SEARCH_DEALS,
    store.sql_kpi_functions: store_sql.CHANNELS_BY_HALF_YEAR,
    campaigns.kpi_report_job: campaigns_sql.SNAPSHOT_AFTER_FEEDS,
    campaigns.daily_kpi_history_job: campaigns_sql.CHANNELS_BY_CLOSE_DATE,
    campaigns.channel_performance: campaigns_sql.CHANNELS_BY_JOINED_SPEND,
    campaigns.channel_performance_campaign_spend: campaigns_sql.CHANNELS_BY_CAMPAIGN_SPEND,
    campaigns.funnel_metrics: campaigns_sql.FUNNEL,
    campaigns.cohort_conversion: campaigns_sql.COHORT_CONVERSION,
    campaigns.campaign_roi: campaigns_sql.CAMPAIGN_ROI,
    campaigns.dashboard_snapshot: campaigns_sql.SNAPSHOTS,
    campaigns.kpi_drilldown: campaigns_sql.DRILLDOWN,
    campaigns.top_campaigns_per_channel: campaigns_sql.TOP_CAMPAIGNS,
    campaigns.campaign_budget_pacing: campaigns_sql.BUDGET_PACING,
    campaigns.monthly_channel_costs: campaigns_sql.MONTHLY_COSTS,
    campaigns.channel_spend_response: campaigns_sql.SPEND_RESPONSE,
    customers.rfm_segmentation_job: customers_sql.SEGMENT_SUMMARY,
    customers.rfm_compute: customers_sql.PROFILES,
    customers.rfm_compute_intraday: customers_sql.INTRADAY_PROFILES,
    customers.rfm_score: customers_sql.SCORES,
    customers.rfm_segments: customers_sql.SEGMENTS,
    customers.rfm_segment_summary: customers_sql.SEGMENT_SUMMARY,
    customers.rfm_score_deciles: customers_sql.ORDER_DECILES,
    customers.rfm_custom_thresholds: customers_sql.THRESHOLD_SEGMENTS,
    customers.rfm_by_cohort: customers_sql.COHORT_SEGMENTS,
    customers.rfm_heatmap: customers_sql.HEATMAP,
    customers.rfm_segment_migration: customers_sql.SEGMENT_MIGRATION,
    customers.rfm_incremental_refresh: customers_sql.REFRESHED_PROFILES,
    customers.high_value_customers: customers_sql.HIGH_VALUE,
    customers.churn_risk_customers: customers_sql.CHURN_RISK,
    customers.audience_export: customers_sql.AUDIENCE_MEMBERS,
    customers.ltv_observed: customers_sql.OBSERVED_LTV,
    customers.ltv_assumed: customers_sql.LTV_SCENARIOS,
    customers.audience_ltv: customers_sql.AUDIENCE_LTV,
    customers.purchase_cohort_value: customers_sql.PURCHASE_COHORTS,
    customers.segment_engagement: customers_sql.SEGMENT_ENGAGEMENT,
    customers.channel_ltv_to_cac: customers_sql.LTV_TO_CAC,
    activity.event_log_clean: activity_sql.CLEAN_LOG,
    activity.data_quality_report: activity_sql.QUALITY_REPORT,
    activity.late_event_report: activity_sql.LATE_EVENTS,
    activity.email_activity_unify: activity_sql.MESSAGES,
    activity.email_campaign_engagement: activity_sql.CAMPAIGN_ENGAGEMENT,
    activity.email_flow_steps: activity_sql.FLOW_STEPS,
    activity.email_suppression_list: activity_sql.SUPPRESSION_LIST,
    activity.email_flow_lift: activity_sql.FLOW_LIFT,
    activity.email_flow_automation: activity_sql.NEXT_SENDS,
    activity.email_activity_job: persons_sql.ENGAGEMENT_BY_PERSON,
    activity.time_to_action: activity_sql.TIME_TO_ACTION,
    activity.active_leads_daily_monthly: activity_sql.ACTIVE_LEADS,
    activity.cohort_retention: activity_sql.COHORT_RETENTION,
    activity.ordered_event_funnel: activity_sql.ORDERED_FUNNEL,
    activity.activity_anomaly_alerts: activity_sql.ANOMALIES,
    activity.lead_activity_profile: activity_sql.LEAD_PROFILES,
    journeys.lead_stage_history: journeys_sql.STAGE_HISTORY,
    journeys.start_end_of_day_summary: journeys_sql.DAILY_STAGE_SUMMARY,
    journeys.stage_throughput_latency: journeys_sql.STAGE_THROUGHPUT,
    journeys.stage_reconciliation: journeys_sql.STAGE_RECONCILIATION,
    journeys.stalled_leads: journeys_sql.STALLED_LEADS,
    journeys.funnel_reached_by_channel: journeys_sql.FUNNEL_REACHED,
    journeys.conversion_time_curve: journeys_sql.CONVERSION_CURVE,
    journeys.attribution_multi_touch: journeys_sql.MULTI_TOUCH_CREDIT,
    journeys.top_conversion_paths: journeys_sql.TOP_PATHS,
    journeys.attribution_shapley: journeys_sql.SHAPLEY_CREDIT,
    journeys.frequent_journey_patterns: journeys_sql.FREQUENT_PATTERNS,
    persons.identity_stitching: persons_sql.IDENTITY_MAP,
    persons.identity_stitching_incremental: persons_sql.PERSON_CHANGES,
    persons.rfm_stitched_persons: persons_sql.PERSON_SEGMENTS,
    streams.stream_live_funnel: streams_sql.FUNNEL_BEFORE_AND_AFTER,
    streams.stream_live_campaign_roi: streams_sql.ROI_AFTER_FEEDS,
    streams.stream_hourly_email_health: streams_sql.HOURLY_EMAIL_HEALTH,
    streams.stream_daily_active_leads: streams_sql.DAILY_ACTIVE_BY_CHANNEL,
    streams.stream_rfm_profiles: streams_sql.PROFILES_WITH_LAST_PURCHASE,
    streams.stream_lead_sessions: streams_sql.SESSIONS,
    streams.stream_send_click_match: streams_sql.SEND_CLICK_MATCHES,
    streams.stream_overdue_follow_ups: streams_sql.OVERDUE_FOLLOW_UPS,
    streams.stream_events_append: store_sql.APPENDED_EVENTS,
}


@pytest.fixture(scope="module")
def only_scalable_plans(spark):
    """Fail on checkpoint, write or toArrow if the plan has a Cartesian product, nested loop join or per-row Python UDF."""

    def with_plan_check(action):
        def wrapper(df):
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
            )
            return action(df)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_plan_check(df_class.checkpoint))
        patch.setattr(df_class, "toArrow", with_plan_check(df_class.toArrow))
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        yield


@pytest.fixture(scope="module", params=["small_tables", "awkward", "empty"])
def runs(request, spark, only_scalable_plans):
    """Run the selected analyses concurrently on one input folder, since each uses only one or two cores."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [case["analysis"] for case in cases if case["runs"] == request.param]
    with settings(
        spark, CLUSTER_LIKE_SETTINGS if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        futures = {
            analysis: pool.submit(lambda fn: fn(spark, folder).toArrow(), analysis)
            for analysis in selected
        }
        yield folder, futures


@pytest.mark.parametrize(
    "analysis", REFERENCE_SQL, ids=lambda analysis: analysis.__name__
)
def test_result_matches_reference_sql(analysis, runs):
    folder, futures = runs
    expected = connect_duckdb(folder).sql(REFERENCE_SQL[analysis]).to_arrow_table()
    assert_same_table(futures[analysis].result(), expected, json_columns=["metadata"])
