"""Customer lifetime value (LTV) and its relation to marketing engagement and spend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    sequence,
    try_divide,
)

from leadloom.functions.numbers import nan_as_null, round_scaled, total
from leadloom.functions.times import (
    month_label,
    month_of,
    calendar_months_between,
    parse_time,
    with_valid_time,
)
from leadloom.operators.events import count_event_type, deduplicate_events
from leadloom.operators.joins import lookup, scalar_aggregate, with_channel
from leadloom.operators.segments import with_audiences
from leadloom.session import materialize
from leadloom.vocabulary import EMAIL_COUNTS, STANDARD_AUDIENCES


def _months_observed() -> Column:
    return expr("greatest(1, max(recency) / 30)")


def _observed_ltv(months: Column, lifespan_months: float) -> Column:
    return round_scaled(col("monetary").cast("double") / months * lifespan_months, 2)


def with_ltv(
    profiles: DataFrame,
    avg_order_value: float | None = None,
    purchase_freq_monthly: float | None = None,
    lifespan_months: float = 24.0,
) -> DataFrame:
    """Add each customer's lifetime value, `ltv`.

    If `avg_order_value` and `purchase_freq_monthly` are both set and non-zero, `ltv` is their product times the
    lifespan. Otherwise, observed monthly spend is extrapolated over the lifespan. The months observed are the
    maximum recency in `profiles` divided by 30 (at least 1), so filtering customers first changes the result.
    """
    if avg_order_value and purchase_freq_monthly:
        return profiles.withColumn(
            "ltv", lit(float(avg_order_value * purchase_freq_monthly * lifespan_months))
        )
    return profiles.withColumn(
        "ltv",
        _observed_ltv(scalar_aggregate(profiles, _months_observed()), lifespan_months),
    )


def audience_ltv(
    scored: DataFrame,
    audiences: Mapping[str, Sequence[str]] = STANDARD_AUDIENCES,
    lifespan_months: float = 24.0,
) -> DataFrame:
    """Sum observed lifetime value by audience and segment; `months` is computed per audience."""
    members = materialize(
        with_audiences(scored, audiences).select(
            "audience", "segment", "recency", "monetary"
        )
    )
    # Small enough to broadcast: one row per requested audience.
    audience_months = broadcast(
        members.groupBy("audience").agg(_months_observed().alias("months"))
    )
    return (
        members.join(audience_months, "audience")
        .groupBy("audience", "segment")
        .agg(
            count("*").alias("customers"),
            F.max("months").alias("months"),
            F.sum(_observed_ltv(col("months"), lifespan_months)).alias("total_ltv"),
        )
    )


def purchase_cohort_value(purchases: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each first-purchase month cohort.

    Every cohort has a row for each month up to the latest purchase overall, including months with no purchases.
    """
    cohort_months = materialize(
        purchases.groupBy("customer_id", month_of("purchased_at").alias("month"))
        .agg(F.sum("amount").alias("spent"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(count("*").alias("buyers"), F.sum("spent").alias("revenue"))
        .withColumn("month_offset", calendar_months_between("first_month", "month"))
    )
    offsets = sequence(
        lit(0),
        calendar_months_between(
            "first_month", scalar_aggregate(cohort_months, F.max("month"))
        ),
    )
    month_spine = cohort_months.where("month_offset = 0").select(
        "first_month", explode(offsets).alias("month_offset")
    )
    window = Window.partitionBy("cohort").orderBy("month_offset")
    return (
        cohort_months.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(month_label("first_month").alias("cohort"), "month_offset")
        .agg(total("buyers").alias("buyers"), total("revenue").alias("revenue"))
        .withColumns(
            {
                "cohort_size": first("buyers").over(window),
                "revenue_so_far": F.sum("revenue").over(window),
            }
        )
        .selectExpr(
            "cohort",
            "month_offset",
            "cohort_size",
            "buyers",
            "double(revenue) AS revenue",
            "buyers / cohort_size AS retention",
            "double(revenue_so_far) / cohort_size AS value_per_customer",
        )
    )


def get_customer_lead_pairs(identity_links: DataFrame) -> DataFrame:
    """Return the distinct non-null (`customer_id`, `lead_id`) pairs that appear together in an identity link."""
    return identity_links.select("customer_id", "lead_id").dropna().distinct()


def segment_engagement(
    scored: DataFrame, identity_links: DataFrame, events: DataFrame
) -> DataFrame:
    """Report the email activity of the leads linked to each segment's customers.

    A lead counts once per segment regardless of how many links it has, but may count in several segments.
    """
    event_types = {
        name: event_type
        for name, event_type in EMAIL_COUNTS.items()
        if name != "bounces"
    }
    customers = materialize(scored.select("customer_id", "segment", "monetary"))
    links = materialize(
        lookup(
            get_customer_lead_pairs(identity_links),
            customers.drop("monetary"),
            "customer_id",
            "inner",
        )
    )
    activity = (
        deduplicate_events(events, list(event_types.values()))
        .groupBy("lead_id")
        .agg(
            *(
                count_event_type(event_type).alias(name)
                for name, event_type in event_types.items()
            )
        )
    )
    per_customer = customers.selectExpr(
        "segment", "1 AS customers", "monetary AS total_monetary"
    )
    per_linked_customer = (
        links.select("segment", "customer_id")
        .distinct()
        .selectExpr("segment", "1 AS linked_customers")
    )
    per_lead = (
        links.selectExpr("segment", "lead_id", "1 AS linked_leads")
        .distinct()
        .join(activity, "lead_id", "left")
    )
    metric_columns = (
        "customers",
        "total_monetary",
        "linked_customers",
        "linked_leads",
        *event_types,
    )
    return (
        per_customer.unionByName(per_linked_customer, allowMissingColumns=True)
        .unionByName(per_lead, allowMissingColumns=True)
        .groupBy("segment")
        .agg(*(total(name).alias(name) for name in metric_columns))
        .withColumns(
            {
                "total_monetary": col("total_monetary").cast("double"),
                "clicks_per_send": try_divide("clicks", "sends"),
            }
        )
    )


def channel_ltv_to_cac(
    customer_ltv: DataFrame,
    identity_links: DataFrame,
    campaigns: DataFrame,
    leads: DataFrame,
) -> DataFrame:
    """Compare the `ltv` of the customers each channel acquired with the channel's spend.

    Attribution is first-touch: a customer gets the channel of their earliest linked lead with a known campaign.
    """
    dated_leads = with_valid_time(leads, "created", parse_time("created_at")).select(
        "lead_id", "campaign_id", "created"
    )
    first_touches = (
        lookup(
            get_customer_lead_pairs(identity_links),
            with_channel(dated_leads, campaigns, "inner"),
            "lead_id",
            "inner",
        )
        .groupBy("customer_id")
        .agg(expr("min_by(channel, struct(created, lead_id)) AS channel"))
    )
    acquired_customers = first_touches.join(customer_ltv, "customer_id").select(
        "channel", "customer_id", "ltv"
    )
    return (
        campaigns.select("channel", nan_as_null("spend").alias("spend"))
        .unionByName(acquired_customers, allowMissingColumns=True)
        .groupBy("channel")
        .agg(
            total("spend").alias("spend"),
            count("customer_id").alias("customers"),
            total("ltv").alias("total_ltv"),
        )
        .selectExpr(
            "*",
            "try_divide(total_ltv, customers) AS avg_ltv",
            "try_divide(spend, customers) AS cac",
            "try_divide(total_ltv, spend) AS ltv_to_cac",
        )
    )
