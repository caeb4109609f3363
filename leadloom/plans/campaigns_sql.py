"""DuckDB reference queries for the KPI and spend reports."""

from leadloom.plans.shared_sql import (
    STAGES,
    nan_to_null_sql,
    round_half_even_sql,
    parse_utc_sql,
)
from leadloom.plans.store_sql import (
    MERGED_CAMPAIGNS,
    MERGED_LEADS,
    build_merged_campaigns_sql,
    build_merged_leads_sql,
)

_SPEND = nan_to_null_sql("spend")
_DEAL_VALUE = nan_to_null_sql("deal_value")
_COHORT = f"strftime({parse_utc_sql('created_at')}, '%Y-%m')"


def build_channel_report_sql(campaigns: str, leads: str, spend_basis: str) -> str:
    """Build the channel report query from campaign and lead tables or subqueries."""
    # Use compensated summation: floating-point error from adding spend once per lead can change half-cent rounding.
    spend_sql = f"fsum({_SPEND})"
    if spend_basis == "campaign":
        spend_sql = f"(SELECT {spend_sql} FROM {campaigns} own WHERE own.channel IS NOT DISTINCT FROM c.channel)"
    return f"""
        SELECT *,
               coalesce({round_half_even_sql("total_spend / nullif(total_leads, 0)", 2)}, 0) AS cpl,
               coalesce({round_half_even_sql("total_spend / nullif(conversions, 0)", 2)}, 0) AS cac,
               coalesce({round_half_even_sql("conversions / nullif(total_leads, 0) * 100", 2)}, 0) AS cvr_pct,
               coalesce({round_half_even_sql("total_deal_value / nullif(total_spend, 0)", 2)}, 0) AS roas
        FROM (
            SELECT channel, count(DISTINCT c.campaign_id) AS campaigns, coalesce({spend_sql}, 0) AS total_spend,
                   count(DISTINCT lead_id) AS total_leads, coalesce(sum(converted), 0)::BIGINT AS conversions,
                   coalesce(sum({_DEAL_VALUE}), 0) AS total_deal_value
            FROM {campaigns} c LEFT JOIN {leads} l ON l.campaign_id = c.campaign_id
            GROUP BY channel
        )
    """


def build_funnel_sql(leads: str) -> str:
    """Build the funnel query from a lead table or subquery."""
    drop_off_sql = round_half_even_sql(
        '(1 - "count" / nullif(lag("count") OVER (ORDER BY ordinal), 0)) * 100', 1
    )
    return f"""
        SELECT *, coalesce({drop_off_sql}, 0) AS drop_off_pct
        FROM (
            SELECT stages.stage, ordinal::BIGINT AS ordinal, count(l.stage) AS "count"
            FROM {STAGES} LEFT JOIN {leads} l ON l.stage = stages.stage GROUP BY ALL
        )
    """


def build_roi_report_sql(campaigns: str, leads: str) -> str:
    """Build the ROI report query from campaign and lead tables or subqueries."""
    roi_sql = round_half_even_sql(
        f"(sum({_DEAL_VALUE}) - cost) / nullif(cost, 0) * 100", 1
    )
    return f"""
        SELECT c.campaign_id, name, channel, coalesce(cost, 0) AS spend, count(lead_id) AS leads,
               coalesce(sum(converted), 0)::BIGINT AS won, coalesce(sum({_DEAL_VALUE}), 0) AS revenue,
               coalesce({roi_sql}, 0) AS roi_pct
        FROM (SELECT campaign_id, name, channel, {_SPEND} AS cost, row_number() OVER () AS n FROM {campaigns}) c
        LEFT JOIN {leads} l ON l.campaign_id = c.campaign_id
        GROUP BY n, c.campaign_id, name, channel, cost
    """


def _build_snapshot_sql(campaigns: str, leads: str, spend_basis: str) -> str:
    return f"""
        SELECT stage, "count", drop_off_pct, printf('%.2f', t.spend)::DOUBLE AS total_spend,
               t.leads AS total_leads, t.conversions AS total_conversions,
               printf('%.2f', t.spend / greatest(t.leads, 1))::DOUBLE AS blended_cpl,
               printf('%.2f', t.spend / greatest(t.conversions, 1))::DOUBLE AS blended_cac,
               printf('%.2f', t.deals)::DOUBLE AS total_deal_value
        FROM (
            SELECT *, (
                SELECT struct_pack(
                    spend := coalesce(sum(total_spend), 0), leads := coalesce(sum(total_leads), 0)::BIGINT,
                    conversions := coalesce(sum(conversions), 0)::BIGINT, deals := coalesce(sum(total_deal_value), 0))
                FROM ({build_channel_report_sql(campaigns, leads, spend_basis)})
            ) AS t
            FROM ({build_funnel_sql(leads)})
        )
    """


CHANNELS_BY_JOINED_SPEND = build_channel_report_sql("campaigns", "leads", "joined_row")
CHANNELS_BY_CAMPAIGN_SPEND = build_channel_report_sql("campaigns", "leads", "campaign")
FUNNEL = build_funnel_sql("leads")
CAMPAIGN_ROI = build_roi_report_sql("campaigns", "leads")
SNAPSHOT_AFTER_FEEDS = _build_snapshot_sql(
    f"({MERGED_CAMPAIGNS})", f"({MERGED_LEADS})", "joined_row"
)
SNAPSHOTS = " UNION ALL ".join(
    f"SELECT '{basis}' AS spend_basis, * FROM ({_build_snapshot_sql('campaigns', 'leads', basis)})"
    for basis in ("joined_row", "campaign")
)

COHORT_CONVERSION = f"""
    SELECT *, {round_half_even_sql("converted / leads * 100", 2)} AS conversion_rate_pct
    FROM (
        SELECT {_COHORT} AS cohort, count(*) AS leads, coalesce(sum(converted), 0)::BIGINT AS converted,
               coalesce(avg({_DEAL_VALUE}), 0) AS avg_deal_value
        FROM leads GROUP BY cohort
    )
"""

DRILLDOWN = f"""
    SELECT ['channel+cohort+stage', 'channel+cohort', 'channel+stage', 'channel',
            'cohort+stage', 'cohort', 'stage', 'total'][grouping(channel, cohort, stage) + 1] AS grouped_by,
           channel, cohort, stage, count(*) AS leads, coalesce(sum(converted), 0)::BIGINT AS conversions,
           coalesce(sum({_DEAL_VALUE}), 0) AS total_deal_value, conversions / count(*) * 100 AS cvr_pct
    FROM (SELECT *, {_COHORT} AS cohort FROM leads LEFT JOIN campaigns USING (campaign_id))
    GROUP BY CUBE (channel, cohort, stage)
    HAVING count(*) > 0
"""

TOP_CAMPAIGNS = f"""
    SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY roi_pct DESC, campaign_id) AS place,
           campaign_id, spend, revenue, roi_pct
    FROM ({CAMPAIGN_ROI})
    WHERE spend > 0 AND campaign_id IN (SELECT campaign_id FROM leads WHERE {_DEAL_VALUE} IS NOT NULL)
    QUALIFY place <= 10
"""

_SCHEDULES = f"""
    SELECT campaign_id, channel, {nan_to_null_sql("budget")} AS budget, {_SPEND} AS spend,
           {parse_utc_sql("start_date")}::DATE AS starts, {parse_utc_sql("end_date")}::DATE AS ends,
           CASE WHEN ends >= starts THEN generate_series(starts, ends, INTERVAL 1 DAY) END AS running
    FROM campaigns
"""

BUDGET_PACING = f"""
    SELECT campaign_id, len(running) AS planned_days,
           len([d FOR d IN running IF d < DATE '2025-01-01']) AS elapsed_days,
           budget * elapsed_days / planned_days AS planned_spend, spend / nullif(planned_spend, 0) AS pace,
           spend * planned_days / nullif(elapsed_days, 0) AS projected_spend, spend > budget AS over_budget
    FROM ({_SCHEDULES}) WHERE campaign_id IS NOT NULL
"""

MONTHLY_COSTS = f"""
    SELECT *, spend / nullif(leads, 0) AS cpl, spend / nullif(conversions, 0) AS cac
    FROM (
        SELECT channel, "month", coalesce(sum(cost), 0) AS spend, sum(lead_rows)::BIGINT AS leads,
               coalesce(sum(converted), 0)::BIGINT AS conversions
        FROM (
            SELECT channel, strftime(unnest(coalesce(running, [NULL])), '%Y-%m') AS "month",
                   spend / coalesce(len(running), 1) AS cost, 0 AS lead_rows, 0 AS converted
            FROM ({_SCHEDULES})
            UNION ALL
            SELECT channel, {_COHORT}, 0, 1, converted FROM leads JOIN campaigns USING (campaign_id)
        )
        GROUP BY ALL
    )
"""

SPEND_RESPONSE = """
    SELECT channel, campaigns, if(fits, slope, NULL) AS elasticity, if(fits, constant, NULL) AS intercept,
           if(fits, r2, NULL) AS r_squared
    FROM (
        SELECT channel, count(*) AS campaigns, regr_slope(ln(n), ln(spend)) AS slope,
               regr_intercept(ln(n), ln(spend)) AS constant, regr_r2(ln(n), ln(spend)) AS r2,
               count(*) >= 5 AND count(DISTINCT spend) > 1 AND count(DISTINCT n) > 1 AS fits
        FROM (
            SELECT campaign_id, channel, spend, count(*) AS n FROM campaigns JOIN leads USING (campaign_id)
            WHERE isfinite(spend) AND spend > 0 GROUP BY ALL
        )
        GROUP BY channel
    )
"""

CHANNELS_BY_CLOSE_DATE = f"""
    WITH closes AS (
        SELECT close_date, lag(close_date) OVER (ORDER BY close_date) AS date_before
        FROM (
            SELECT DATE '0001-01-01' AS close_date
            UNION SELECT max(received_at)::DATE FROM campaign_feed GROUP BY batch_id
            UNION SELECT max(received_at)::DATE FROM lead_feed GROUP BY batch_id
        )
    ),
    lead_totals AS (
        SELECT close_date, campaign_id, count(lead_id) AS n, sum(converted) AS won, fsum({_DEAL_VALUE}) AS worth
        FROM closes, LATERAL ({build_merged_leads_sql("batch_date <= close_date")}) GROUP BY ALL
    ),
    states AS (
        SELECT close_date, date_before, channel, count(campaign_id) AS campaigns,
               coalesce(fsum({_SPEND}), 0) AS total_spend, coalesce(sum(n), 0)::BIGINT AS total_leads,
               coalesce(sum(won), 0)::BIGINT AS conversions, coalesce(fsum(worth), 0) AS total_deal_value
        FROM (FROM closes, LATERAL ({build_merged_campaigns_sql("batch_date <= close_date")}))
        LEFT JOIN lead_totals USING (close_date, campaign_id) GROUP BY ALL
    )
    SELECT s.* EXCLUDE (date_before), s.total_leads - coalesce(p.total_leads, 0) AS leads_change,
           s.conversions - coalesce(p.conversions, 0) AS conversions_change
    FROM states s LEFT JOIN states p ON p.close_date = s.date_before AND p.channel IS NOT DISTINCT FROM s.channel
    WHERE s.date_before IS NOT NULL
"""
