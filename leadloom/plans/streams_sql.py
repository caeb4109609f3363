"""DuckDB SQL equivalents of the streaming jobs' results after all input has been processed."""

from leadloom.plans.activity_sql import LEAD_ACTIVE_DAYS
from leadloom.plans.campaigns_sql import FUNNEL, build_funnel_sql, build_roi_report_sql
from leadloom.plans.customers_sql import PROFILES, PURCHASE_TOTALS
from leadloom.plans.shared_sql import DISTINCT_EVENTS, ENGAGEMENT_TYPES_SQL
from leadloom.plans.store_sql import MERGED_CAMPAIGNS, MERGED_LEADS

FUNNEL_BEFORE_AND_AFTER = f"""
    SELECT stage, earlier."count" AS count_before, later."count", later.drop_off_pct
    FROM ({FUNNEL}) earlier JOIN ({build_funnel_sql(f"({MERGED_LEADS})")}) later USING (stage)
"""

ROI_AFTER_FEEDS = f"""
    SELECT * EXCLUDE (name) FROM ({build_roi_report_sql(f"({MERGED_CAMPAIGNS})", f"({MERGED_LEADS})")})
    WHERE campaign_id IS NOT NULL
"""

HOURLY_EMAIL_HEALTH = f"""
    SELECT date_trunc('hour', t) AS hour_start, count(*) FILTER (event_type = 'email_sent') AS sends,
           count(*) FILTER (event_type = 'email_open') AS opens, count(*) FILTER (event_type = 'email_click') AS clicks,
           count(*) FILTER (event_type = 'email_reply') AS replies,
           count(*) FILTER (event_type = 'email_bounce') AS bounces,
           bounces >= 2 AND bounces > sends / 5 AS bounce_alert
    FROM ({DISTINCT_EVENTS}) GROUP BY hour_start HAVING sends + opens + clicks + replies + bounces > 0
"""

DAILY_ACTIVE_BY_CHANNEL = f"""
    SELECT active_on AS event_date, channel, count(*) AS active_leads
    FROM ({LEAD_ACTIVE_DAYS}) LEFT JOIN leads USING (lead_id) LEFT JOIN campaigns USING (campaign_id) GROUP BY ALL
"""

PROFILES_WITH_LAST_PURCHASE = f"""
    SELECT * EXCLUDE (net_amount) FROM ({PURCHASE_TOTALS}) JOIN ({PROFILES}) USING (customer_id)
"""

SESSIONS = f"""
    SELECT lead_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
           bool_or(event_type IN ('form_submit', 'demo_request')) AS has_form
    FROM (
        SELECT *, count(*) FILTER (paused) OVER (PARTITION BY lead_id ORDER BY t) AS pauses
        FROM (
            SELECT *, t > lag(t) OVER (PARTITION BY lead_id ORDER BY t) + INTERVAL 30 MINUTE AS paused
            FROM ({DISTINCT_EVENTS}) WHERE event_type IN {ENGAGEMENT_TYPES_SQL}
        )
    )
    GROUP BY lead_id, pauses
"""

SEND_CLICK_MATCHES = f"""
    WITH mails AS (SELECT DISTINCT m ->> 'message_id' AS message_id, lead_id, event_type, t FROM ({DISTINCT_EVENTS}))
    SELECT message_id, lead_id, s.t AS sent_at, c.t AS clicked_at,
           (epoch_us(c.t) - epoch_us(s.t)) // 1000000 AS delay_seconds
    FROM mails s JOIN mails c USING (message_id, lead_id)
    WHERE s.event_type = 'email_sent' AND c.event_type = 'email_click' AND c.t BETWEEN s.t AND s.t + INTERVAL 72 HOUR
"""

OVERDUE_FOLLOW_UPS = f"""
    WITH log AS ({DISTINCT_EVENTS})
    SELECT DISTINCT rule_id, lead_id, triggered_at, due_at
    FROM (
        SELECT rule_id, lead_id, action_type, t AS triggered_at, t + to_minutes(due_minutes) AS due_at
        FROM flow_rules JOIN log ON event_type = trigger_type
    ) triggers
    WHERE due_at < (SELECT max(t) FROM log) AND NOT EXISTS (
        SELECT 1 FROM log
        WHERE log.lead_id = triggers.lead_id AND event_type = action_type AND t > triggered_at AND t <= due_at
    )
"""
