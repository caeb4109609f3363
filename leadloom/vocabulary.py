"""Business labels used by the reports. All labels are matched exactly."""

# Funnel stages in business order. A lost lead is outside the funnel.
FUNNEL_STAGES = ("new", "mql", "sql", "opportunity", "won")
OPEN_STAGES = FUNNEL_STAGES[:-1]
KNOWN_STAGES = (*FUNNEL_STAGES, "lost")

# Lead-initiated event types. Any of these marks a lead as "active".
ENGAGEMENT_TYPES = (
    "page_view",
    "campaign_visit",
    "form_submit",
    "demo_request",
    "email_open",
    "email_click",
    "email_reply",
)
FORM_TYPES = ("form_submit", "demo_request")

# Event types that count as campaign touchpoints for conversion attribution.
TOUCH_TYPES = ("campaign_visit", "email_click")

# Maps each report column to the email event type it counts.
EMAIL_COUNTS = {
    "sends": "email_sent",
    "opens": "email_open",
    "clicks": "email_click",
    "replies": "email_reply",
    "bounces": "email_bounce",
}

# RFM segments: one row per recency score, one column per frequency/monetary score from 1 to 5.
SEGMENT_GRID = {
    1: ("Lost", "At Risk", "At Risk", "At Risk", "Can't Lose Them"),
    2: (
        "Hibernating",
        "About to Sleep",
        "About to Sleep",
        "Can't Lose Them",
        "Can't Lose Them",
    ),
    3: (
        "Hibernating",
        "Hibernating",
        "Needs Attention",
        "Potential Loyalist",
        "Potential Loyalist",
    ),
    4: ("Hibernating", "Needs Attention", "Promising", "Loyal Customers", "Champions"),
    5: ("Promising", "Promising", "Recent Customers", "Loyal Customers", "Champions"),
}
OFF_GRID_SEGMENT = "Other"

# Segments included in the two standard audiences.
HIGH_VALUE_SEGMENTS = ("Champions", "Loyal Customers", "Can't Lose Them")
CHURN_RISK_SEGMENTS = ("At Risk", "About to Sleep", "Hibernating", "Lost")
STANDARD_AUDIENCES = {
    "high_value": HIGH_VALUE_SEGMENTS,
    "churn_risk": CHURN_RISK_SEGMENTS,
}
