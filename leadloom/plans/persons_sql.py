"""DuckDB reference queries for identity resolution, using minimum-label propagation to find connected components."""

from leadloom.plans.activity_sql import MESSAGES, SUPPRESSION_LIST
from leadloom.plans.customers_sql import (
    PURCHASES,
    build_rfm_aggregates_sql,
    build_rfm_scores_sql,
)
from leadloom.plans.store_sql import EXTENDED_LOG

_PERSONAL_IDENTIFIERS = {
    "lead": "lead_id",
    "customer": "customer_id",
    "email": "lower(trim(email, ' '))",
}
_ALL_IDENTIFIERS = {**_PERSONAL_IDENTIFIERS, "device": "device_id"}


def _build_identity_resolution_sql(
    identifiers: dict[str, str], link_filter: str = "true"
) -> str:
    node_exprs = ", ".join(
        f"if(trim({id_expr}, ' ') != '', '{id_type}:' || {id_expr}, NULL)"
        for id_type, id_expr in identifiers.items()
    )
    return f"""
        WITH RECURSIVE seen AS (
            SELECT [n FOR n IN [{node_exprs}] IF n IS NOT NULL] AS nodes FROM identity_links WHERE {link_filter}
        ),
        edges AS (SELECT DISTINCT a, unnest(nodes) AS b FROM (SELECT nodes, unnest(nodes) AS a FROM seen)),
        smallest (node, person_key) USING KEY (node) AS (
            SELECT a, min(b) FROM edges GROUP BY a
            UNION ALL
            SELECT b, min(offer.person_key)
            FROM smallest offer JOIN edges ON a = offer.node JOIN recurring.smallest held ON held.node = b
            WHERE offer.person_key < held.person_key GROUP BY b
        )
        SELECT *, count(*) OVER (PARTITION BY person_key) AS person_size FROM smallest
    """


IDENTITY_MAP = f"""
    SELECT split_part(node, ':', 1) AS kind, node[len(kind) + 2:] AS identifier, person_key, person_size
    FROM ({_build_identity_resolution_sql(_ALL_IDENTIFIERS)})
"""

PERSON_CHANGES = f"""
    SELECT *, count(*) OVER (PARTITION BY new_person_key) AS merged_persons
    FROM (
        SELECT DISTINCT earlier.person_key AS old_person_key, earlier.person_size AS old_size,
               later.person_key AS new_person_key, later.person_size AS new_size
        FROM ({_build_identity_resolution_sql(_ALL_IDENTIFIERS, "seen_at < TIMESTAMP '2024-10-01'")}) earlier JOIN ({_build_identity_resolution_sql(_ALL_IDENTIFIERS)}) later USING (node)
    )
"""

_PERSON_PROFILES = f"""
    SELECT min(customer_id) AS person_id, count(DISTINCT customer_id) AS accounts, {build_rfm_aggregates_sql()}
    FROM ({PURCHASES}) LEFT JOIN ({_build_identity_resolution_sql(_PERSONAL_IDENTIFIERS)}) ON node = 'customer:' || customer_id
    GROUP BY coalesce(person_key, 'customer:' || customer_id)
"""
PERSON_SEGMENTS = f"""
    SELECT person_id, accounts, recency, frequency, monetary, rfm_score, segment
    FROM ({build_rfm_scores_sql(_PERSON_PROFILES, "person_id")})
"""

ENGAGEMENT_BY_PERSON = f"""
    WITH grown_log AS ({EXTENDED_LOG}), persons AS ({_build_identity_resolution_sql(_PERSONAL_IDENTIFIERS)})
    SELECT who AS person_key, count(DISTINCT lead_id) AS mailed_leads, count(*) AS sent,
           count(*) FILTER (bounces > 0) AS bounced, count(*) FILTER (bounces = 0 AND opens > 0) AS opened,
           count(*) FILTER (bounces = 0 AND clicks > 0) AS clicked,
           count(*) FILTER (bounces = 0 AND replies > 0) AS replied, max(sent_at) AS last_sent_at, suppressed_at,
           count(*) FILTER (sent_at > suppressed_at) AS sent_after_stop
    FROM (
        SELECT *, coalesce(person_key, 'lead:' || lead_id) AS who
        FROM ({MESSAGES.replace("lead_events", "grown_log")}) LEFT JOIN persons ON node = 'lead:' || lead_id
    ) LEFT JOIN (
        SELECT coalesce(person_key, 'lead:' || lead_id) AS who, min(suppressed_at) AS suppressed_at
        FROM ({SUPPRESSION_LIST.replace("lead_events", "grown_log")}) LEFT JOIN persons ON node = 'lead:' || lead_id
        GROUP BY who
    ) USING (who)
    GROUP BY who, suppressed_at
"""
