"""DuckDB SQL equivalents of the store analyses."""

from leadloom.plans.shared_sql import (
    parse_json_object_sql,
    nan_to_null_sql,
    round_half_even_sql,
    parse_utc_sql,
)

_COLUMNS = {
    "campaigns": (
        "campaign_id",
        "name",
        "channel",
        "start_date",
        "end_date",
        "budget",
        "spend",
    ),
    "leads": (
        "lead_id",
        "campaign_id",
        "created_at",
        "stage",
        "converted",
        "converted_at",
        "deal_value",
    ),
    "lead_events": ("id", "lead_id", "event_type", "occurred_at", "metadata"),
}
_TYPES = {
    "budget": "double",
    "spend": "double",
    "deal_value": "double",
    "converted": "bigint",
    "id": "bigint",
}
_REQUIRED_KEYS = {
    "campaign_feed": ["campaign_id", "name", "channel"],
    "lead_feed": ["lead_id", "campaign_id", "created_at"],
    "event_feed": ["lead_id", "event_type", "occurred_at"],
}

_CONVERTED = r"""
    CASE json_type(p, '$.converted')
        WHEN 'BOOLEAN' THEN ((p ->> 'converted') = 'true')::BIGINT
        WHEN 'VARCHAR' THEN try_cast(regexp_extract(p ->> 'converted', '^[+-]?\d+$') AS BIGINT)
        WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(p ->> 'converted' AS DOUBLE)) AS BIGINT)
        ELSE try_cast(p ->> 'converted' AS BIGINT)
    END
"""


def _build_feed_validation_sql(feed: str) -> str:
    return f"""
        SELECT *, count(reason) OVER (PARTITION BY batch_id) = 0 AS accepted,
               count(*) OVER (PARTITION BY batch_id) AS batch_records,
               max(received_at::DATE) OVER (PARTITION BY batch_id) AS batch_date
        FROM (
            SELECT '{feed}' AS feed, *,
                   [k FOR k IN {_REQUIRED_KEYS[feed]} IF NOT list_contains(json_keys(p), k)][1] AS missing_key,
                   CASE WHEN p IS NULL THEN 'not_an_object'
                        WHEN missing_key IS NOT NULL THEN 'missing_key'
                        WHEN feed = 'lead_feed' AND json_exists(p, '$.converted') AND {_CONVERTED} IS NULL
                            THEN 'bad_converted'
                   END AS reason
            FROM (SELECT *, {parse_json_object_sql("payload")} AS p FROM {feed})
        )
    """


def _build_optional_field_sql(
    key: str, default: str, value_sql: str | None = None
) -> str:
    value_sql = value_sql or f"p ->> '{key}'"
    return f"CASE WHEN json_exists(p, '$.{key}') THEN {value_sql} ELSE {default} END AS {key}"


def _build_money_field_sql(key: str) -> str:
    decimal_sql = (
        rf"regexp_extract(p ->> '{key}', '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return _build_optional_field_sql(
        key, "0", f"[x FOR x IN [try_cast({decimal_sql} AS DOUBLE)] IF isfinite(x)][1]"
    )


def _build_upsert_sql(
    table: str, feed: str, key: str, optional_fields: str, batch_filter: str
) -> str:
    required_fields = ", ".join(
        f"p ->> '{name}' AS {name}" for name in _REQUIRED_KEYS[feed]
    )
    return f"""
        SELECT * EXCLUDE (seq) FROM (
            SELECT *, NULL AS seq FROM {table}
            UNION ALL
            SELECT {required_fields}, {optional_fields}, seq FROM ({_build_feed_validation_sql(feed)}) WHERE accepted AND {batch_filter}
        )
        QUALIFY {key} IS NULL OR row_number() OVER (PARTITION BY {key} ORDER BY seq DESC NULLS LAST) = 1
    """


def _build_load_audit_sql(table: str, feed: str, key: str | None) -> str:
    is_new = "true"
    if key:
        is_new = f"""(p ->> '{key}') IS NULL OR (
            (p ->> '{key}') NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)
            AND seq = min(seq) OVER (PARTITION BY accepted, p ->> '{key}'))"""
    return f"""
        SELECT feed, received_at::DATE AS received_date, count(*) AS records,
               count(*) FILTER (NOT accepted) AS refused, count(*) FILTER (accepted) AS written,
               count(*) FILTER (accepted AND is_new) AS rows_added,
               ((SELECT count(*) FROM {table}) + sum(rows_added) OVER (ORDER BY received_date))::BIGINT AS table_rows
        FROM (SELECT *, {is_new} AS is_new FROM ({_build_feed_validation_sql(feed)}))
        GROUP BY feed, received_date
    """


STORE_DESCRIPTION = " UNION ALL ".join(
    f"""
    SELECT '{phase}' AS phase, '{table}' AS table_name, '{column}' AS column_name, {ordinal}::BIGINT AS ordinal,
           '{_TYPES.get(column, "string")}' AS data_type, count(*) AS row_count,
           count(*) - count({nan_to_null_sql(column) if _TYPES.get(column) == "double" else column}) AS null_count
    FROM {table} WHERE {phase == "reopened"}
    """
    for phase in ("created", "reopened")
    for table, columns in _COLUMNS.items()
    for ordinal, column in enumerate(columns, start=1)
)

BAD_RECORDS = " UNION ALL ".join(
    f"SELECT feed, seq, batch_id, reason, missing_key, batch_records FROM ({_build_feed_validation_sql(feed)}) WHERE reason IS NOT NULL"
    for feed in _REQUIRED_KEYS
)

DUPLICATE_BATCHES = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, batch_id, min(received_at) AS received_at, count(*) AS records,
           first(batch_id) OVER (PARTITION BY list(payload ORDER BY payload) ORDER BY min(seq)) AS first_batch_id
    FROM {feed} GROUP BY batch_id QUALIFY batch_id != first_batch_id
    """ for feed in _REQUIRED_KEYS)


def build_merged_campaigns_sql(batch_filter: str = "true") -> str:
    """Build SQL for the campaigns table after upserting the accepted batches that match `batch_filter`."""
    optional_fields = [
        _build_optional_field_sql("start_date", "''"),
        _build_optional_field_sql("end_date", "''"),
        _build_money_field_sql("budget"),
        _build_money_field_sql("spend"),
    ]
    return _build_upsert_sql(
        "campaigns",
        "campaign_feed",
        "campaign_id",
        ", ".join(optional_fields),
        batch_filter,
    )


def build_merged_leads_sql(batch_filter: str = "true") -> str:
    """Build SQL for the leads table after upserting the accepted batches that match `batch_filter`."""
    optional_fields = [
        _build_optional_field_sql("stage", "'new'"),
        _build_optional_field_sql("converted", "0", _CONVERTED),
        _build_optional_field_sql("converted_at", "NULL"),
        _build_money_field_sql("deal_value"),
    ]
    return _build_upsert_sql(
        "leads", "lead_feed", "lead_id", ", ".join(optional_fields), batch_filter
    )


MERGED_CAMPAIGNS = build_merged_campaigns_sql()
MERGED_LEADS = build_merged_leads_sql()

# Whitespace and key order in new metadata are unspecified, so compare that column as parsed JSON.
APPENDED_EVENTS = f"""
    SELECT seq, (SELECT coalesce(max(id), 0) FROM lead_events) + row_number() OVER (ORDER BY seq) AS id,
           p ->> 'lead_id' AS lead_id, p ->> 'event_type' AS event_type, p ->> 'occurred_at' AS occurred_at,
           {_build_optional_field_sql("metadata", "'{}'", "coalesce((p -> 'metadata')::VARCHAR, 'null')")}
    FROM ({_build_feed_validation_sql("event_feed")}) WHERE accepted
"""

EXTENDED_LOG = f"""
    SELECT *, len(list_distinct(json_keys({parse_json_object_sql("metadata")}))) AS metadata_keys
    FROM (SELECT * FROM lead_events UNION ALL SELECT * EXCLUDE (seq) FROM ({APPENDED_EVENTS}))
"""

_BEFORE_AND_AFTER = (
    (
        "campaigns",
        MERGED_CAMPAIGNS,
        f"coalesce(fsum({nan_to_null_sql('spend')}), 0)",
        "NULL::BIGINT",
    ),
    (
        "leads",
        MERGED_LEADS,
        f"coalesce(fsum({nan_to_null_sql('deal_value')}), 0)",
        "NULL",
    ),
    ("lead_events", EXTENDED_LOG, "NULL", "max(id)"),
)
SIZES_AFTER_EACH_FEED = " UNION ALL ".join(
    f"""
    SELECT unnest(range{phase_range}) AS phase, '{table}' AS table_name, count(*) AS row_count, {amount_sql} AS amount,
           {last_id_sql} AS last_id
    FROM {source}
    """
    for load_phase, (table, merged_sql, amount_sql, last_id_sql) in enumerate(
        _BEFORE_AND_AFTER, start=1
    )
    for phase_range, source in (
        ((0, load_phase), table),
        ((load_phase, 4), f"({merged_sql})"),
    )
)

LOAD_AUDIT = f"""
    ({_build_load_audit_sql("campaigns", "campaign_feed", "campaign_id")})
    UNION ALL ({_build_load_audit_sql("leads", "lead_feed", "lead_id")})
    UNION ALL ({_build_load_audit_sql("lead_events", "event_feed", None)})
"""

LARGE_SEARCH_DEALS = f"""
    SELECT l.lead_id, c.campaign_id, c.name, l.deal_value, count(e.id) AS matching_events, max(e.id) AS last_event_id
    FROM leads l
    JOIN campaigns c USING (campaign_id)
    LEFT JOIN lead_events e ON e.lead_id = l.lead_id AND e.event_type = 'email_click'
    WHERE l.lead_id IS NOT NULL AND c.channel = 'search_ads' AND l.stage = 'won' AND {nan_to_null_sql("l.deal_value")} >= 1000
    GROUP BY ALL
"""

CHANNELS_BY_HALF_YEAR = f"""
    WITH dated AS (SELECT *, {parse_utc_sql("created_at")} >= TIMESTAMP '2024-07-01' AS is_later FROM leads),
    halves AS (
        SELECT channel, count(lead_id) FILTER (NOT is_later) AS leads_before,
               count(lead_id) FILTER (is_later) AS leads_after,
               coalesce(sum(converted) FILTER (NOT is_later), 0) AS won_before,
               coalesce(sum(converted) FILTER (is_later), 0) AS won_after,
               coalesce(sum({nan_to_null_sql("deal_value")}) FILTER (is_later IS NOT NULL), 0) AS revenue,
               (SELECT sum({nan_to_null_sql("o.spend")}) FROM campaigns o WHERE o.channel IS NOT DISTINCT FROM c.channel) AS cost
        FROM campaigns c LEFT JOIN dated USING (campaign_id) GROUP BY c.channel
    )
    SELECT channel, leads_before, leads_after,
           coalesce({round_half_even_sql("won_before / nullif(leads_before, 0) * 100", 2)}, 0) AS cvr_pct_before,
           coalesce({round_half_even_sql("won_after / nullif(leads_after, 0) * 100", 2)}, 0) AS cvr_pct_after,
           coalesce({round_half_even_sql("(1 - won_after / nullif(won_before, 0)) * 100", 1)}, 0) AS conversion_drop_pct,
           coalesce({round_half_even_sql("(revenue - cost) / nullif(cost, 0) * 100", 1)}, 0) AS roi_pct
    FROM halves
"""
