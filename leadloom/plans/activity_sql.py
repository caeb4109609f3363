"""DuckDB reference queries for the activity log analyses."""

from leadloom.plans.shared_sql import (
    DISTINCT_EVENTS,
    ENGAGEMENT_TYPES_SQL,
    parse_json_object_sql,
    nan_to_null_sql,
    parse_utc_sql,
)

CLEAN_LOG = f"""
    SELECT id, lead_id, event_type, t AS event_time, t::DATE AS event_date,
           m ->> 'message_id' AS message_id, m ->> 'campaign_id' AS campaign_id, copies
    FROM ({DISTINCT_EVENTS})
"""

# Predicates that a valid row must satisfy, keyed by table and rule name.
_ROW_QUALITY_RULES = {
    "campaigns": {
        "null_id": "campaign_id IS NOT NULL",
        "bad_dates": f"{parse_utc_sql('start_date')} <= {parse_utc_sql('end_date')}",
        "bad_spend": f"{nan_to_null_sql('spend')} >= 0",
    },
    "leads": {
        "null_id": "lead_id IS NOT NULL",
        "orphan": "campaign_id IN (SELECT campaign_id FROM campaigns)",
        "bad_time": f"{parse_utc_sql('created_at')} IS NOT NULL",
        "unknown_stage": "stage IN ('new', 'mql', 'sql', 'opportunity', 'won', 'lost')",
        "converted_mismatch": "converted = (stage IS NOT DISTINCT FROM 'won')::BIGINT",
    },
    "lead_events": {
        "orphan": "lead_id IN (SELECT lead_id FROM leads)",
        "bad_time": f"{parse_utc_sql('occurred_at')} IS NOT NULL",
        "bad_metadata": f"{parse_json_object_sql('metadata')} IS NOT NULL",
        "repeat": "row_number() OVER (PARTITION BY lead_id, event_type, occurred_at, metadata) = 1",
    },
    "customer_transactions": {
        "null_id": "customer_id IS NOT NULL",
        "bad_time": f"{parse_utc_sql('transaction_date')} IS NOT NULL",
        "null_amount": "amount IS NOT NULL",
        "repeat": "row_number() OVER (PARTITION BY customer_id, transaction_date, amount) = 1",
    },
}
QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked, count(*) FILTER (good IS NOT TRUE) AS failed
    FROM (SELECT {predicate} AS good FROM {table})
    """
    for table, rules in _ROW_QUALITY_RULES.items()
    for rule, predicate in rules.items()
)

LATE_EVENTS = f"""
    SELECT t::DATE AS event_date, count(*) AS events, count(*) FILTER (late > 3600e6) AS over_one_hour,
           count(*) FILTER (late > 24 * 3600e6) AS over_one_day, count(*) FILTER (late > 168 * 3600e6) AS over_one_week,
           max(late) // 1000000 AS max_late_seconds
    FROM (
        SELECT t, epoch_us(max(t) OVER (ORDER BY id)) - epoch_us(t) AS late
        FROM (SELECT id, {parse_utc_sql("occurred_at")} AS t FROM lead_events) WHERE t IS NOT NULL
    )
    GROUP BY event_date
"""

MESSAGES = f"""
    WITH mails AS (SELECT *, m ->> 'message_id' AS message_id FROM ({DISTINCT_EVENTS})),
    sends AS (
        SELECT * FROM mails WHERE event_type = 'email_sent'
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY t, id) = 1
    )
    SELECT message_id, s.lead_id, s.m ->> 'campaign_id' AS campaign_id, s.m ->> 'flow' AS flow, s.t AS sent_at,
           count(*) FILTER (r.event_type = 'email_open') AS opens,
           count(*) FILTER (r.event_type = 'email_click') AS clicks,
           count(*) FILTER (r.event_type = 'email_reply') AS replies,
           count(*) FILTER (r.event_type = 'email_bounce') AS bounces,
           min(r.t) FILTER (r.event_type = 'email_open') AS first_open_at,
           min(r.t) FILTER (r.event_type = 'email_click') AS first_click_at
    FROM sends s JOIN mails r USING (message_id) GROUP BY ALL
"""

CAMPAIGN_ENGAGEMENT = f"""
    SELECT campaign_id, channel, count(*) AS sent, count(*) FILTER (bounces > 0) AS bounced,
           sent - bounced AS delivered, count(*) FILTER (bounces = 0 AND opens > 0) AS opened,
           count(*) FILTER (bounces = 0 AND clicks > 0) AS clicked,
           count(*) FILTER (bounces = 0 AND replies > 0) AS replied,
           bounced / sent AS bounce_rate, opened / nullif(delivered, 0) AS open_rate,
           clicked / nullif(delivered, 0) AS click_rate, replied / nullif(delivered, 0) AS reply_rate
    FROM ({MESSAGES}) LEFT JOIN campaigns USING (campaign_id) GROUP BY campaign_id, channel
"""

FLOW_STEPS = f"""
    WITH steps AS (
        SELECT lead_id, m ->> 'flow' AS flow, try_cast(m ->> 'step' AS BIGINT) AS step, count(*) AS n, min(t) AS t
        FROM ({DISTINCT_EVENTS})
        WHERE event_type = 'email_sent' AND flow IS NOT NULL AND json_type(m, '$.step') IN ('BIGINT', 'UBIGINT')
        GROUP BY ALL
    )
    SELECT a.flow, a.step, sum(a.n)::BIGINT AS sends, count(*) AS leads, count(b.t) AS continued,
           (1 - continued / count(*)) * 100 AS drop_off_pct,
           avg((epoch_us(b.t) - epoch_us(a.t)) / 3600e6) AS avg_hours_to_next
    FROM steps a LEFT JOIN steps b ON (b.lead_id, b.flow, b.step) = (a.lead_id, a.flow, a.step + 1) AND b.t >= a.t
    GROUP BY a.flow, a.step
"""

SUPPRESSION_LIST = f"""
    WITH log AS ({DISTINCT_EVENTS}),
    stops AS (
        SELECT lead_id, t AS suppressed_at, if(event_type = 'unsubscribe', 'unsubscribe', 'hard_bounce') AS reason
        FROM log WHERE event_type = 'unsubscribe' OR event_type = 'email_bounce' AND (m ->> 'bounce') = 'hard'
        QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY t, id) = 1
    )
    SELECT stops.*, count(t) AS sends_after, max(t) AS last_sent_after
    FROM stops LEFT JOIN log ON log.lead_id = stops.lead_id AND event_type = 'email_sent' AND t > suppressed_at
    GROUP BY ALL
"""

NEXT_SENDS = f"""
    WITH log AS (SELECT * FROM ({DISTINCT_EVENTS}) WHERE t < TIMESTAMP '2025-01-01'),
    sends AS (
        SELECT lead_id, t, m ->> 'flow' AS flow,
               if(json_type(m, '$.step') IN ('BIGINT', 'UBIGINT'), try_cast(m ->> 'step' AS BIGINT), NULL) AS step
        FROM log WHERE event_type = 'email_sent'
    ),
    states AS (
        SELECT l.lead_id, stage,
               coalesce(max(t) FILTER (event_type = 'stage_changed' AND (m ->> 'to') = stage),
                        {parse_utc_sql("created_at")}) AS entered,
               count(*) FILTER (event_type = 'unsubscribe'
                                OR event_type = 'email_bounce' AND (m ->> 'bounce') = 'hard') AS stops
        FROM leads l LEFT JOIN log USING (lead_id) WHERE l.lead_id IS NOT NULL GROUP BY l.lead_id, stage, created_at
    ),
    choices AS (
        SELECT lead_id, rule_id, NULL AS step_id, NULL AS flow, NULL AS step, t + to_minutes(due_minutes) AS due_at
        FROM flow_rules JOIN log ON event_type = trigger_type
        WHERE action_type = 'email_sent' AND NOT EXISTS (FROM sends s WHERE s.lead_id = log.lead_id AND s.t > log.t)
        UNION ALL
        SELECT l.lead_id, NULL, step_id, d.flow, d.step, greatest(entered, max(s.t)) + to_minutes(wait_minutes)
        FROM states l JOIN flow_definitions d ON list_contains(entry_stages, stage)
        LEFT JOIN sends s ON s.lead_id = l.lead_id AND s.flow = d.flow
        GROUP BY l.lead_id, step_id, d.flow, d.step, entered, wait_minutes HAVING d.step - 1 = coalesce(max(s.step), 0)
    )
    SELECT l.lead_id,
           CASE WHEN stops > 0 THEN 'suppressed' WHEN due_at IS NULL THEN 'none'
                WHEN due_at <= TIMESTAMP '2025-01-01' THEN 'due' ELSE 'scheduled' END AS decision,
           rule_id, flow, step, due_at
    FROM states l LEFT JOIN choices c ON c.lead_id = l.lead_id AND stops = 0 AND due_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.lead_id ORDER BY rule_id IS NULL, due_at, rule_id, step_id) = 1
"""

TIME_TO_ACTION = f"""
    WITH log AS ({DISTINCT_EVENTS}),
    waits AS (
        SELECT rule_id, triggers.id, (epoch_us(actions.t) - epoch_us(triggers.t)) / 60e6 AS wait
        FROM (SELECT * FROM flow_rules JOIN log ON event_type = trigger_type) triggers
        ASOF LEFT JOIN log actions
            ON actions.lead_id = triggers.lead_id AND actions.event_type = action_type AND actions.t > triggers.t
    )
    SELECT rule_id, rule_name, count(id) AS triggers, count(wait) AS acted,
           count(*) FILTER (wait <= due_minutes) AS on_time, avg(wait) AS avg_minutes,
           quantile_cont(wait, 0.5) AS median_minutes, quantile_cont(wait, 0.9) AS p90_minutes
    FROM flow_rules LEFT JOIN waits USING (rule_id) GROUP BY ALL
"""

LEAD_ACTIVE_DAYS = f"SELECT DISTINCT lead_id, t::DATE AS active_on FROM ({DISTINCT_EVENTS}) WHERE event_type IN {ENGAGEMENT_TYPES_SQL}"

ACTIVE_LEADS = f"""
    WITH active AS ({LEAD_ACTIVE_DAYS}),
    calendar AS (
        SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS event_date FROM active
    )
    SELECT event_date, count(DISTINCT lead_id) FILTER (active_on = event_date) AS dau,
           count(DISTINCT lead_id) FILTER (active_on > event_date - 7) AS wau, count(DISTINCT lead_id) AS mau,
           dau / nullif(mau, 0) AS stickiness
    FROM calendar LEFT JOIN active ON active_on BETWEEN event_date - 29 AND event_date GROUP BY event_date
"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY born) AS cohort_size
        FROM (SELECT lead_id, date_trunc('month', {parse_utc_sql("created_at")}) AS born FROM leads WHERE lead_id IS NOT NULL)
    )
    SELECT strftime(born, '%Y-%m') AS cohort, datediff('month', born, active_on) AS month_offset, cohort_size,
           count(DISTINCT lead_id) AS active_leads, active_leads / cohort_size AS retention
    FROM members JOIN ({LEAD_ACTIVE_DAYS}) USING (lead_id) WHERE active_on >= born GROUP BY cohort, month_offset, cohort_size
"""

ORDERED_FUNNEL = f"""
    WITH log AS ({DISTINCT_EVENTS}),
    chains AS (
        SELECT s.lead_id, s.t + INTERVAL 168 HOUR AS deadline, unnest([1, 2, 3, 4]) AS step,
               unnest([s.t, o.t, c.t, f.t]) AS reached_at
        FROM (SELECT * FROM log WHERE event_type = 'email_sent') s
        ASOF LEFT JOIN (SELECT * FROM log WHERE event_type = 'email_open') o ON o.lead_id = s.lead_id AND o.t > s.t
        ASOF LEFT JOIN (SELECT * FROM log WHERE event_type = 'email_click') c ON c.lead_id = o.lead_id AND c.t > o.t
        ASOF LEFT JOIN (SELECT * FROM log WHERE event_type = 'form_submit') f ON f.lead_id = c.lead_id AND f.t > c.t
    )
    SELECT *, coalesce((1 - leads / nullif(lag(leads) OVER (ORDER BY step), 0)) * 100, 0) AS drop_off_pct
    FROM (
        SELECT step::BIGINT AS step, event_type, count(DISTINCT lead_id) FILTER (reached_at <= deadline) AS leads
        FROM (VALUES (1, 'email_sent'), (2, 'email_open'), (3, 'email_click'), (4, 'form_submit')) v (step, event_type)
        LEFT JOIN chains USING (step) GROUP BY ALL
    )
"""

DAILY_COUNTS = f"""
    SELECT event_type, t::DATE AS event_date, count(*) AS n FROM ({DISTINCT_EVENTS})
    WHERE event_type IS NOT NULL GROUP BY ALL
"""

ANOMALIES = f"""
    WITH counts AS ({DAILY_COUNTS}),
    calendar AS (
        SELECT event_type,
               unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM counts))::DATE
                   AS event_date
        FROM (SELECT DISTINCT event_type FROM counts)
    ),
    series AS (SELECT *, coalesce(n, 0) AS events FROM calendar LEFT JOIN counts USING (event_type, event_date))
    SELECT *,
           CASE WHEN events - baseline_mean > 4 * baseline_sd AND events - baseline_mean >= 10 THEN 'spike'
                WHEN baseline_mean - events > 4 * baseline_sd AND baseline_mean - events >= 10 THEN 'drop'
           END AS alert
    FROM (
        SELECT s.event_type, s.event_date, s.events, avg(b.events) AS baseline_mean,
               stddev_samp(b.events) AS baseline_sd
        FROM (SELECT *, event_date - unnest(range(7, 57, 7))::INTEGER AS earlier FROM series) s
        JOIN series b ON b.event_type = s.event_type AND b.event_date = s.earlier
        WHERE s.event_date >= (SELECT min(event_date) + 56 FROM counts) GROUP BY ALL
    )
"""

LEAD_PROFILES = f"""
    SELECT lead_id, stage, converted, channel, count(id) AS events, count(DISTINCT t::DATE) AS active_days,
           count(*) FILTER (event_type = 'email_sent') AS emails_sent,
           count(*) FILTER (event_type = 'email_click') AS email_clicks,
           count(*) FILTER (event_type = 'sales_call') AS sales_calls,
           count(DISTINCT m ->> 'campaign_id') AS campaigns_seen, min(t) AS first_event_at, max(t) AS last_event_at,
           last(event_type ORDER BY t, id) AS last_event_type
    FROM leads LEFT JOIN campaigns USING (campaign_id) LEFT JOIN ({DISTINCT_EVENTS}) USING (lead_id)
    WHERE lead_id IS NOT NULL GROUP BY ALL
"""

# Exact results used to validate the approximate analyses.

EXACT_ACTIVE_LEADS = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', t)::DATE AS period_start, sum(copies)::BIGINT AS events,
           count(DISTINCT lead_id) AS active_leads
    FROM ({DISTINCT_EVENTS}) WHERE event_type IN {ENGAGEMENT_TYPES_SQL} GROUP BY period_start
    """ for grain in ("day", "week", "month"))

EXACT_RESPONSE_SECONDS = f"""
    SELECT flow, response, list(delay) AS delays
    FROM (
        SELECT flow, unnest(['open', 'click']) AS response,
               (epoch_us(unnest([first_open_at, first_click_at])) - epoch_us(sent_at)) / 1e6 AS delay
        FROM ({MESSAGES})
    )
    WHERE delay >= 0 GROUP BY ALL
"""

EXACT_ITEM_COUNTS = f"""
    SELECT dimension, item, count(*) AS events, sum(count(*)) OVER (PARTITION BY dimension)::BIGINT AS total
    FROM (
        SELECT unnest(['lead_id', 'campaign_id', 'url']) AS dimension,
               unnest([lead_id, m ->> 'campaign_id', m ->> 'url']) AS item
        FROM (SELECT lead_id, {parse_json_object_sql("metadata")} AS m FROM lead_events)
    )
    WHERE item IS NOT NULL GROUP BY dimension, item
"""

EXACT_CHANNEL_AUDIENCES = f"""
    SELECT channel, list(DISTINCT lead_id) AS audience
    FROM lead_events JOIN campaigns ON campaign_id = ({parse_json_object_sql("metadata")} ->> 'campaign_id')
    WHERE lead_id IS NOT NULL AND channel IS NOT NULL GROUP BY channel
"""

FLOW_LIFT = f"""
    WITH sends AS (SELECT lead_id, m ->> 'flow' AS flow, t FROM ({DISTINCT_EVENTS}) WHERE event_type = 'email_sent'),
    watched AS (
        SELECT lead_id, channel, {parse_utc_sql("created_at")} AS created, created + INTERVAL 720 HOUR AS judged_at,
               coalesce(converted > 0, false) AS converts
        FROM leads LEFT JOIN campaigns USING (campaign_id)
        WHERE lead_id IS NOT NULL AND judged_at < TIMESTAMP '2025-01-01'
          AND (NOT converts OR {parse_utc_sql("converted_at")} >= judged_at)
    ),
    peers AS (
        SELECT flow, count(*) FILTER (got) AS m, count(*) FILTER (NOT got) AS u,
               avg(converts::INT) FILTER (got) AS p, avg(converts::INT) FILTER (NOT got) AS q
        FROM (
            SELECT *, EXISTS (FROM sends s WHERE s.lead_id = l.lead_id AND s.flow = f.flow AND t < judged_at) AS got
            FROM watched l, (SELECT DISTINCT flow FROM sends) f
        )
        GROUP BY flow, channel, date_trunc('month', created) HAVING m > 0 AND u > 0
    )
    SELECT flow, sum(m)::BIGINT AS mailed, sum(u)::BIGINT AS unmailed, sum(w * p) AS mailed_rate,
           sum(w * q) AS expected_rate, mailed_rate / nullif(expected_rate, 0) AS lift,
           sqrt(sum(w * w * (p * (1 - p) / m + q * (1 - q) / u))) AS difference_se
    FROM (SELECT *, m / sum(m) OVER (PARTITION BY flow) AS w FROM peers) GROUP BY flow
"""
