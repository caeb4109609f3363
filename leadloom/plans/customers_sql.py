"""DuckDB reference queries for the customer analyses."""

from leadloom.plans.shared_sql import (
    DISTINCT_EVENTS,
    days_between_sql,
    nan_to_null_sql,
    round_half_even_sql,
    parse_utc_sql,
)

_SEGMENT = """
    CASE WHEN r_score > 5 OR fm_avg > 5 THEN 'Other'
         WHEN r_score >= 4 AND fm_avg = 5 THEN 'Champions'
         WHEN r_score >= 4 AND fm_avg = 4 THEN 'Loyal Customers'
         WHEN r_score = 5 THEN if(fm_avg = 3, 'Recent Customers', 'Promising')
         WHEN r_score = 4 THEN ['Hibernating', 'Needs Attention', 'Promising'][fm_avg]
         WHEN r_score = 3 AND fm_avg >= 4 THEN 'Potential Loyalist'
         WHEN r_score = 3 THEN if(fm_avg = 3, 'Needs Attention', 'Hibernating')
         WHEN fm_avg = 5 OR r_score = 2 AND fm_avg = 4 THEN 'Can''t Lose Them'
         WHEN r_score = 2 THEN if(fm_avg = 1, 'Hibernating', 'About to Sleep')
         ELSE if(fm_avg = 1, 'Lost', 'At Risk')
    END
"""

PURCHASES = f"""
    SELECT customer_id, {parse_utc_sql("transaction_date")} AS t, amount
    FROM customer_transactions WHERE customer_id IS NOT NULL AND t IS NOT NULL
"""


def build_rfm_aggregates_sql(reference_time: str = "TIMESTAMP '2025-01-01'") -> str:
    """Build SQL for the three RFM aggregates over purchases with timestamp `t` and `amount` columns."""
    return f"""
        {days_between_sql("max(t)", reference_time)} AS recency, count(*) AS frequency,
        greatest(coalesce(sum(amount), 0), 0) AS monetary
    """


def _build_segment_labels_sql(scores_sql: str) -> str:
    return f"""
        SELECT * REPLACE (monetary::DOUBLE AS monetary), 100 * r_score + 10 * f_score + m_score AS rfm_score,
               round_even((f_score + m_score) / 2, 0)::BIGINT AS fm_avg, {_SEGMENT} AS segment
        FROM ({scores_sql})
    """


def build_rfm_scores_sql(
    profiles_sql: str,
    customer_col: str = "customer_id",
    num_quantiles: int = 5,
    within: str = "NULL",
) -> str:
    """Build SQL that assigns RFM scores and segments from an exact ranking of all profiles."""

    def build_bucket_sql(rank_function: str, order_by: str) -> str:
        rank_expr = (
            f"{rank_function}() OVER (PARTITION BY {within} ORDER BY {order_by})"
        )
        rank_span = f"greatest(count(*) OVER (PARTITION BY {within}) - 1, 1)"
        return f"greatest(1, (({rank_expr} - 1) * {num_quantiles} + {rank_span} - 1) // {rank_span})"

    return _build_segment_labels_sql(f"""
        SELECT *, {num_quantiles + 1} - {build_bucket_sql("rank", "recency")} AS r_score,
               {build_bucket_sql("row_number", f"frequency, {customer_col}")} AS f_score,
               {build_bucket_sql("row_number", f"monetary, {customer_col}")} AS m_score
        FROM ({profiles_sql})
    """)


def _build_ltv_sql(lifespan_months: int, within: str = "NULL") -> str:
    return round_half_even_sql(
        f"monetary / greatest(1, max(recency) OVER (PARTITION BY {within}) / 30) * {lifespan_months}",
        2,
    )


_EXACT_PROFILES = f"SELECT customer_id, {build_rfm_aggregates_sql()} FROM ({PURCHASES}) GROUP BY customer_id"

PROFILES = f"SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM ({_EXACT_PROFILES})"
SEGMENTS = build_rfm_scores_sql(_EXACT_PROFILES)
SCORES = f"SELECT * EXCLUDE (segment) FROM ({SEGMENTS})"
HIGH_VALUE = f"SELECT * FROM ({SEGMENTS}) WHERE fm_avg >= 4 AND r_score IN (2, 4, 5) OR fm_avg = 5 AND r_score = 1"
CHURN_RISK = f"SELECT * FROM ({SEGMENTS}) WHERE segment IN ('At Risk', 'About to Sleep', 'Hibernating', 'Lost')"

INTRADAY_PROFILES = f"""
    SELECT user_id, {build_rfm_aggregates_sql("TIMESTAMP '2024-01-31'")}
    FROM (SELECT user_id, ts AS t, {nan_to_null_sql("value")} AS amount FROM events WHERE event_type = 'purchase')
    WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY user_id
"""

_ORDER_PROFILES = f"""
    SELECT o_custkey, {build_rfm_aggregates_sql("TIMESTAMP '2001-08-02'")}
    FROM (SELECT o_custkey, o_orderdate AS t, try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2)) AS amount FROM orders)
    WHERE o_custkey IS NOT NULL AND t IS NOT NULL GROUP BY o_custkey
"""
ORDER_DECILES = build_rfm_scores_sql(_ORDER_PROFILES, "o_custkey", 10)

SEGMENT_SUMMARY = f"""
    SELECT segment, count(*) AS customer_count,
           {round_half_even_sql("sum(monetary::DECIMAL(28, 2))::DOUBLE / count(*)", 2)} AS avg_monetary,
           {round_half_even_sql("sum(recency) / count(*)", 2)} AS avg_recency_days,
           {round_half_even_sql("sum(frequency) / count(*)", 2)} AS avg_frequency
    FROM ({SEGMENTS}) GROUP BY segment
"""

THRESHOLD_SEGMENTS = _build_segment_labels_sql(f"""
    SELECT *, 5 - len([e FOR e IN [30, 90, 180, 365] IF e < recency]) AS r_score,
           1 + len([e FOR e IN [1, 3, 6, 12] IF e < frequency]) AS f_score,
           1 + len([e FOR e IN [50, 150, 400, 1000] IF e < monetary]) AS m_score
    FROM ({_EXACT_PROFILES})
""")

_COHORT_PROFILES = f"""
    SELECT customer_id, strftime(min(t), '%Y-%m') AS cohort, {build_rfm_aggregates_sql()} FROM ({PURCHASES}) GROUP BY customer_id
"""
COHORT_SEGMENTS = f"SELECT * EXCLUDE (rfm_score) FROM ({build_rfm_scores_sql(_COHORT_PROFILES, within='cohort')})"

HEATMAP = f"""
    SELECT r_score, fm_avg, {_SEGMENT} AS segment, count(customer_id) AS customers,
           coalesce(sum(monetary), 0) AS total_monetary, avg(monetary) AS avg_monetary,
           customers / nullif(sum(customers) OVER (), 0) AS customer_share,
           total_monetary / nullif(sum(total_monetary) OVER (), 0) AS monetary_share
    FROM (SELECT range AS r_score, unnest([1, 2, 3, 4, 5])::BIGINT AS fm_avg FROM range(1, 6))
    LEFT JOIN ({SCORES}) USING (r_score, fm_avg)
    GROUP BY r_score, fm_avg
"""

_QUARTERLY_PROFILES = f"""
    SELECT as_of, customer_id, {build_rfm_aggregates_sql("as_of")}
    FROM (
        SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 3 MONTH)) AS as_of
        FROM ({PURCHASES})
    )
    WHERE t < as_of GROUP BY as_of, customer_id
"""
SEGMENT_MIGRATION = f"""
    WITH snapshots AS ({build_rfm_scores_sql(_QUARTERLY_PROFILES, within="as_of")})
    SELECT later.as_of::DATE AS as_of, earlier.segment AS from_segment, later.segment AS to_segment,
           count(*) AS customers, sum(later.monetary - coalesce(earlier.monetary, 0)) AS monetary_change
    FROM snapshots later
    LEFT JOIN snapshots earlier
        ON earlier.customer_id = later.customer_id AND earlier.as_of = later.as_of - INTERVAL 3 MONTH
    WHERE later.as_of > DATE '2024-01-01' GROUP BY ALL
"""

PURCHASE_TOTALS = f"""
    SELECT customer_id, max(t) AS last_purchase_at, coalesce(sum(amount), 0)::DOUBLE AS net_amount
    FROM ({PURCHASES}) GROUP BY customer_id
"""
REFRESHED_PROFILES = f"""
    SELECT totals.*, recency, frequency, monetary, segment
    FROM ({PURCHASE_TOTALS}) totals JOIN ({SEGMENTS}) USING (customer_id)
"""

AUDIENCE_MEMBERS = f"""
    SELECT audience, customer_id, segment, rfm_score, monetary
    FROM ({SEGMENTS}) JOIN (
        VALUES ('vip', 'Champions'), ('vip', 'Can''t Lose Them'),
               ('win_back', 'Can''t Lose Them'), ('win_back', 'At Risk'),
               ('grow', 'Potential Loyalist'), ('grow', 'Promising'), ('grow', 'Recent Customers')
    ) AS lists (audience, segment) USING (segment)
"""

OBSERVED_LTV = f"SELECT customer_id, recency, frequency, monetary, segment, {_build_ltv_sql(24)} AS ltv FROM ({SEGMENTS})"

LTV_SCENARIOS = f"""
    WITH profiles AS ({PROFILES})
    SELECT 'assumed' AS scenario, customer_id, monetary, 2400::DOUBLE AS ltv FROM profiles
    UNION ALL SELECT 'zero_frequency', customer_id, monetary, {_build_ltv_sql(24)} FROM profiles
    UNION ALL SELECT 'value_only', customer_id, monetary, {_build_ltv_sql(36)} FROM profiles
"""

AUDIENCE_LTV = f"""
    SELECT audience, segment, count(*) AS customers, max(observed) AS "months", sum(ltv) AS total_ltv
    FROM (
        SELECT *, greatest(1, max(recency) OVER (PARTITION BY audience) / 30) AS observed,
               {_build_ltv_sql(24, "audience")} AS ltv
        FROM (
            SELECT 'high_value' AS audience, * FROM ({HIGH_VALUE}) UNION ALL SELECT 'churn_risk', * FROM ({CHURN_RISK})
        )
    )
    GROUP BY ALL
"""

PURCHASE_COHORTS = f"""
    WITH bought AS (SELECT *, date_trunc('month', min(t) OVER (PARTITION BY customer_id)) AS born FROM ({PURCHASES})),
    calendar AS (
        SELECT born, count(DISTINCT customer_id) AS cohort_size,
               unnest(generate_series(0, datediff('month', born, (SELECT max(t) FROM bought)))) AS month_offset
        FROM bought GROUP BY born
    ),
    cells AS (
        SELECT c.born, month_offset, cohort_size, count(DISTINCT customer_id) AS buyers,
               coalesce(sum(amount), 0) AS takings
        FROM calendar c LEFT JOIN bought b ON b.born = c.born AND datediff('month', b.born, t) = month_offset
        GROUP BY ALL
    )
    SELECT strftime(born, '%Y-%m') AS cohort, month_offset, cohort_size, buyers, takings::DOUBLE AS revenue,
           buyers / cohort_size AS retention,
           sum(takings) OVER (PARTITION BY born ORDER BY month_offset)::DOUBLE / cohort_size AS value_per_customer
    FROM cells
"""

SEGMENT_ENGAGEMENT = f"""
    WITH members AS ({SEGMENTS}),
    links AS (SELECT segment, customer_id, lead_id FROM members JOIN identity_links USING (customer_id)
              WHERE lead_id IS NOT NULL),
    mails AS (SELECT segment, event_type
              FROM (SELECT DISTINCT segment, lead_id FROM links) JOIN ({DISTINCT_EVENTS}) USING (lead_id))
    SELECT *, clicks / nullif(sends, 0) AS clicks_per_send
    FROM (
        SELECT segment, count(*) AS customers, sum(monetary) AS total_monetary,
               (SELECT count(DISTINCT customer_id) FROM links WHERE segment = s.segment) AS linked_customers,
               (SELECT count(DISTINCT lead_id) FROM links WHERE segment = s.segment) AS linked_leads,
               (SELECT count(*) FROM mails WHERE segment = s.segment AND event_type = 'email_sent') AS sends,
               (SELECT count(*) FROM mails WHERE segment = s.segment AND event_type = 'email_open') AS opens,
               (SELECT count(*) FROM mails WHERE segment = s.segment AND event_type = 'email_click') AS clicks,
               (SELECT count(*) FROM mails WHERE segment = s.segment AND event_type = 'email_reply') AS replies
        FROM members s GROUP BY segment
    )
"""

LTV_TO_CAC = f"""
    WITH brought AS (
        SELECT channel, ltv
        FROM ({OBSERVED_LTV}) JOIN identity_links USING (customer_id) JOIN leads USING (lead_id)
        JOIN campaigns USING (campaign_id)
        WHERE {parse_utc_sql("created_at")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {parse_utc_sql("created_at")}, lead_id) = 1
    )
    SELECT *, total_ltv / nullif(customers, 0) AS avg_ltv, spend / nullif(customers, 0) AS cac,
           total_ltv / nullif(spend, 0) AS ltv_to_cac
    FROM (
        SELECT c.channel, spend, count(ltv) AS customers, coalesce(sum(ltv), 0) AS total_ltv
        FROM (SELECT channel, coalesce(sum({nan_to_null_sql("spend")}), 0) AS spend FROM campaigns GROUP BY channel) c
        LEFT JOIN brought b ON b.channel IS NOT DISTINCT FROM c.channel GROUP BY ALL
    )
"""
