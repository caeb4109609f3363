"""DuckDB reference queries for the lead journey analyses."""

from leadloom.plans.shared_sql import (
    DISTINCT_EVENTS,
    STAGES,
    days_between_sql,
    parse_json_object_sql,
    nan_to_null_sql,
    parse_utc_sql,
)

STAGE_HISTORY = f"""
    SELECT lead_id, row_number() OVER in_order AS version, stage, t AS valid_from, lead(t) OVER in_order AS valid_to
    FROM (
        SELECT * FROM (SELECT *, m ->> 'to' AS stage FROM ({DISTINCT_EVENTS}))
        WHERE event_type = 'stage_changed' AND stage IS NOT NULL
        QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY lead_id ORDER BY t, id)
    )
    WINDOW in_order AS (PARTITION BY lead_id ORDER BY t, id)
"""

_STAGE_TRANSITIONS = f"SELECT *, lead(stage) OVER (PARTITION BY lead_id ORDER BY version) AS next_stage FROM ({STAGE_HISTORY})"

DAILY_STAGE_SUMMARY = f"""
    WITH periods AS (SELECT stage, valid_from::DATE AS began, valid_to::DATE AS ended FROM ({STAGE_HISTORY})),
    calendar AS (
        SELECT stage,
               unnest((SELECT generate_series(min(began), max(began), INTERVAL 1 DAY) FROM periods))::DATE
                   AS summary_date
        FROM (SELECT DISTINCT stage FROM periods)
    )
    SELECT summary_date, stage,
           count(*) FILTER (began < summary_date AND (ended IS NULL OR ended >= summary_date)) AS start_of_day,
           count(*) FILTER (began = summary_date) AS entered, count(*) FILTER (ended = summary_date) AS exited,
           start_of_day + entered - exited AS end_of_day
    FROM calendar JOIN periods USING (stage) GROUP BY summary_date, stage
"""

STAGE_THROUGHPUT = f"""
    SELECT date_trunc('week', valid_to)::DATE AS week_start, stage AS from_stage, next_stage AS to_stage,
           count(*) AS moves, count(DISTINCT lead_id) AS leads, avg(waited) AS avg_hours,
           quantile_cont(waited, 0.5) AS median_hours, quantile_cont(waited, 0.9) AS p90_hours
    FROM (SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS waited FROM ({_STAGE_TRANSITIONS}))
    WHERE valid_to IS NOT NULL GROUP BY ALL
"""

STAGE_RECONCILIATION = f"""
    SELECT l.stage AS stored_stage, h.stage AS logged_stage, count(*) AS leads,
           coalesce(sum({nan_to_null_sql("deal_value")}), 0) AS total_deal_value, l.stage IS NOT DISTINCT FROM h.stage AS agrees
    FROM leads l
    LEFT JOIN (SELECT lead_id, max_by(stage, version) AS stage FROM ({STAGE_HISTORY}) GROUP BY ALL) h USING (lead_id)
    WHERE l.lead_id IS NOT NULL GROUP BY l.stage, h.stage
"""

STALLED_LEADS = f"""
    WITH stays AS (
        SELECT *, TIMESTAMP '2025-01-01' AS as_of FROM ({STAGE_HISTORY})
        WHERE stage IN ('new', 'mql', 'sql', 'opportunity')
    )
    SELECT lead_id, stage, valid_from AS since, (epoch_us(as_of) - epoch_us(valid_from)) / 3600e6 AS "hours",
           usual_hours, "hours" / nullif(usual_hours, 0) AS wait_ratio, deal_value
    FROM stays JOIN (
        SELECT stage, quantile_cont((epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6, 0.9) AS usual_hours
        FROM stays WHERE valid_to < as_of GROUP BY stage
    ) USING (stage) JOIN (
        SELECT lead_id, {nan_to_null_sql("deal_value")} AS deal_value FROM leads
        WHERE stage IN ('new', 'mql', 'sql', 'opportunity') AND coalesce(converted, 0) <= 0
    ) USING (lead_id)
    WHERE (valid_to IS NULL OR valid_to >= as_of) AND "hours" > usual_hours
"""

# Transition counts used to solve for win probabilities. A null next stage marks an open period.
STAGE_TRANSITIONS_BY_CHANNEL = f"""
    SELECT channel, moves.stage, next_stage, count(*) AS periods
    FROM ({_STAGE_TRANSITIONS}) moves LEFT JOIN leads USING (lead_id) LEFT JOIN campaigns USING (campaign_id) GROUP BY ALL
"""

FUNNEL_REACHED = f"""
    WITH seen AS (
        SELECT lead_id, stage FROM leads
        UNION ALL
        SELECT lead_id, {parse_json_object_sql("metadata")} ->> 'to' FROM lead_events WHERE event_type = 'stage_changed'
    ),
    best AS (
        SELECT l.lead_id, channel, coalesce(max(ordinal), 1) AS furthest
        FROM leads l LEFT JOIN campaigns USING (campaign_id) JOIN seen USING (lead_id)
        LEFT JOIN {STAGES} ON stages.stage = seen.stage GROUP BY ALL
    )
    SELECT channel, stage, ordinal::BIGINT AS ordinal, count(*) FILTER (furthest >= ordinal) AS reached,
           coalesce((1 - reached / nullif(lag(reached) OVER (PARTITION BY channel ORDER BY ordinal), 0)) * 100, 0)
               AS drop_off_pct
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ordinal FROM best) JOIN {STAGES} USING (ordinal)
    GROUP BY channel, stage, ordinal
"""

CONVERSION_CURVE = f"""
    WITH watched AS (
        SELECT channel, {parse_utc_sql("created_at")} AS created, {parse_utc_sql("converted_at")} AS won_at,
               TIMESTAMP '2025-01-01' AS cutoff, (converted > 0 AND won_at < cutoff) IS TRUE AS converts,
               {days_between_sql("created", "if(converts, won_at, cutoff)")} AS duration
        FROM leads LEFT JOIN campaigns USING (campaign_id)
        WHERE created < cutoff AND (converted > 0 AND (won_at IS NULL OR won_at < created)) IS NOT TRUE
    ),
    points AS (
        SELECT channel, duration AS "days",
               (SELECT count(*) FROM watched o WHERE o.channel IS NOT DISTINCT FROM w.channel
                AND o.duration >= w.duration) AS at_risk,
               count(*) AS conversions
        FROM watched w WHERE converts GROUP BY channel, duration
    )
    SELECT *, 1 - product(1 - conversions / at_risk) OVER (PARTITION BY channel ORDER BY "days") AS converted_share
    FROM points
"""

_JOURNEYS = f"""
    outcomes AS (
        SELECT lead_id, campaign_id AS own_campaign, coalesce({nan_to_null_sql("deal_value")}, 0) AS worth,
               CASE WHEN converted > 0 THEN {parse_utc_sql("converted_at")} END AS won_at
        FROM leads WHERE lead_id IS NOT NULL
    ),
    touches AS (
        SELECT lead_id, t, id, m ->> 'campaign_id' AS campaign_id FROM ({DISTINCT_EVENTS}) JOIN outcomes USING (lead_id)
        WHERE event_type IN ('campaign_visit', 'email_click') AND campaign_id IS NOT NULL
          AND (won_at IS NULL OR t <= won_at)
    )
"""

MULTI_TOUCH_CREDIT = f"""
    WITH {_JOURNEYS},
    weighed AS (
        SELECT coalesce(campaign_id, own_campaign) AS campaign_id, worth,
               row_number() OVER (PARTITION BY lead_id ORDER BY t, id) AS place,
               count(*) OVER (PARTITION BY lead_id) AS n,
               coalesce(pow(0.5, (epoch_us(won_at) - epoch_us(t)) / 86400e6 / 7), 1) AS weight,
               sum(weight) OVER (PARTITION BY lead_id) AS weights
        FROM outcomes LEFT JOIN touches USING (lead_id) WHERE won_at IS NOT NULL
    )
    SELECT model, campaign_id, sum(credit) AS conversions, sum(credit * worth) AS revenue
    FROM (
        SELECT 'first' AS model, 1::DOUBLE AS credit, * FROM weighed WHERE place = 1
        UNION ALL SELECT 'last', 1, * FROM weighed WHERE place = n
        UNION ALL SELECT 'linear', 1 / n, * FROM weighed
        UNION ALL SELECT 'time_decay', weight / weights, * FROM weighed
    )
    GROUP BY ALL
"""

# Each lead's channels in chronological order, with consecutive duplicates removed.
CHANNEL_TRANSITIONS = f"""
    WITH {_JOURNEYS},
    steps AS (
        SELECT lead_id, t, id, coalesce(channel, '(unknown)') AS via
        FROM touches LEFT JOIN campaigns USING (campaign_id)
        QUALIFY via IS DISTINCT FROM lag(via) OVER (PARTITION BY lead_id ORDER BY t, id)
    )
    SELECT lead_id, won_at IS NOT NULL AS converts, worth, list(via ORDER BY t, id) AS channels
    FROM steps JOIN outcomes USING (lead_id) GROUP BY ALL
"""

TOP_PATHS = f"""
    SELECT row_number() OVER (ORDER BY conversions DESC, path) AS place, *
    FROM (
        SELECT array_to_string(channels, ' > ') AS path, count(*) AS conversions, sum(worth) AS revenue
        FROM ({CHANNEL_TRANSITIONS}) WHERE converts GROUP BY ALL
    )
    QUALIFY place <= 50
"""

# Events up to conversion for each lead in the leads table, with `won` flagging converted leads.
_JOURNEYS = f"""
    SELECT e.*, won_at IS NOT NULL AS won
    FROM ({DISTINCT_EVENTS}) e
    JOIN (SELECT lead_id, if(converted > 0, {parse_utc_sql("converted_at")}, NULL) AS won_at FROM leads) USING (lead_id)
    WHERE won_at IS NULL OR t <= won_at
"""

SHAPLEY_CREDIT = f"""
    WITH mixes AS (
        SELECT mix, count(*) AS n, count(*) FILTER (won) AS wins
        FROM (
            SELECT won, list_sort(list(DISTINCT coalesce(channel, '(unknown)'))) AS mix
            FROM ({_JOURNEYS}) LEFT JOIN campaigns ON campaign_id = (m ->> 'campaign_id')
            WHERE event_type IN ('campaign_visit', 'email_click') AND (m ->> 'campaign_id') IS NOT NULL
            GROUP BY lead_id, won
        )
        GROUP BY mix
    ),
    members AS (SELECT *, unnest(mix) AS channel FROM mixes),
    gains AS (
        SELECT channel, len(whole.mix)::INT AS width, list_contains(part.mix, channel) AS joins,
               len(part.mix)::INT - joins::INT AS earlier, whole.n * part.wins / part.n AS worth
        FROM members whole JOIN mixes part ON list_has_all(whole.mix, part.mix)
    )
    SELECT channel, sum(n)::BIGINT AS leads, sum(wins)::BIGINT AS conversions,
           (SELECT sum(if(joins, worth, -worth) * factorial(earlier) * factorial(width - earlier - 1)
                       / factorial(width))
            FROM gains WHERE gains.channel = members.channel) AS attributed_conversions
    FROM members GROUP BY channel
"""

FREQUENT_PATTERNS = f"""
    WITH RECURSIVE steps AS (
        SELECT DISTINCT lead_id, won, event_type, t FROM ({_JOURNEYS}) WHERE event_type != 'stage_changed'
    ),
    everyone AS (SELECT count(DISTINCT lead_id) AS n, count(DISTINCT lead_id) FILTER (won) AS wins FROM steps),
    followers (lead_id, won, types, reached) AS (
        SELECT DISTINCT lead_id, won, []::VARCHAR[], TIMESTAMP '-infinity' FROM steps
        UNION ALL
        SELECT lead_id, won, longer, first_at FROM (
            SELECT f.lead_id, f.won, list_append(types, event_type) AS longer, min(t) AS first_at
            FROM followers f JOIN steps s ON s.lead_id = f.lead_id AND t > reached GROUP BY ALL
        ), everyone
        QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(20, n / 20)
    )
    SELECT array_to_string(types, ' > ') AS pattern, len(types) AS pattern_length, count(*) AS leads,
           count(*) FILTER (won) AS conversions, count(*) FILTER (won) / count(*) / nullif(wins / n, 0) AS lift
    FROM followers, everyone WHERE len(types) > 0 GROUP BY types, wins, n
"""
