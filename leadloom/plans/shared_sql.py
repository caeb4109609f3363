"""Shared SQL fragments for the DuckDB reference queries.

The reference queries follow the analysis definitions as directly as possible, using plain joins and
full-table windows, so they stay independent of the scalability optimizations in the Spark operators.
"""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"

ENGAGEMENT_TYPES_SQL = """
    ('page_view', 'campaign_visit', 'form_submit', 'demo_request', 'email_open', 'email_click', 'email_reply')
"""
STAGES = "(VALUES ('new', 1), ('mql', 2), ('sql', 3), ('opportunity', 4), ('won', 5)) AS stages (stage, ordinal)"


def parse_utc_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    return rf"""(CASE WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}') THEN
        try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(ltrim(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
    END)"""


def parse_json_object_sql(expr: str) -> str:
    """Build SQL that returns the input if it is a single valid JSON object, or null otherwise."""
    return f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END)"


def nan_to_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN with null in a double expression."""
    return f"if(isnan({expr}), NULL, {expr})"


def round_half_even_sql(expr: str, decimal_places: int) -> str:
    """Build SQL that scales by 10**decimal_places, rounds half to even and scales back."""
    return f"(round_even(({expr})::DOUBLE * {10**decimal_places}, 0) / {10**decimal_places} + 0.0)"


def days_between_sql(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods from `start` to `end`, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


# Deduplicated valid events, each with its lowest ID, UTC timestamp `t` and metadata object `m`.
DISTINCT_EVENTS = f"""
    SELECT min(id) AS id, count(*) AS copies, lead_id, event_type,
           {parse_utc_sql("occurred_at")} AS t, {parse_json_object_sql("metadata")} AS m
    FROM lead_events
    WHERE lead_id IS NOT NULL AND {parse_utc_sql("occurred_at")} IS NOT NULL
    GROUP BY lead_id, event_type, occurred_at, metadata
"""
