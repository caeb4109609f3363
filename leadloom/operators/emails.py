"""Email message aggregation, engagement metrics, flow step reports and suppression lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, when

from leadloom.functions.times import HOUR, micros_between
from leadloom.operators.events import (
    count_event_type,
    hash_metadata,
    deduplicate_events,
    merge_duplicates,
    filter_lead_events,
    filter_valid_events,
    with_metadata,
)
from leadloom.operators.joins import lookup, salted_lookup, with_channel
from leadloom.session import materialize
from leadloom.vocabulary import EMAIL_COUNTS


def email_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated sends and responses, with `message_id`, `campaign_id` and `flow`."""
    emails = deduplicate_events(
        events, list(EMAIL_COUNTS.values()), ["message_id", "campaign_id", "flow"]
    )
    return emails.select(
        "id", "lead_id", "event_type", "event_time", "message_id", "campaign_id", "flow"
    )


def aggregate_messages(emails: DataFrame) -> DataFrame:
    """Aggregate `email_events` into one row per sent message.

    Message attributes come from the earliest send. Responses are matched on `message_id` alone, regardless
    of their lead or timestamp. A single aggregation does both, so no join is needed.
    """
    response_types = {
        name: event_type for name, event_type in EMAIL_COUNTS.items() if name != "sends"
    }
    send_struct = expr(
        "if(event_type = 'email_sent', struct(event_time, id, lead_id, campaign_id, flow), NULL)"
    )
    return (
        emails.where("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(
            F.min(send_struct).alias("send"),
            *(
                count_event_type(event_type).alias(name)
                for name, event_type in response_types.items()
            ),
            expr(
                "min(event_time) FILTER (WHERE event_type = 'email_open') AS first_open_at"
            ),
            expr(
                "min(event_time) FILTER (WHERE event_type = 'email_click') AS first_click_at"
            ),
        )
        .where("send IS NOT NULL")
        .selectExpr(
            "message_id",
            "send.lead_id",
            "send.campaign_id",
            "send.flow",
            "send.event_time AS sent_at",
            *response_types,
            "first_open_at",
            "first_click_at",
        )
    )


def responses_without_send(emails: DataFrame) -> DataFrame:
    """Return the responses in `email_events` that have no matching send."""
    sent_ids = emails.where("event_type = 'email_sent'").select("message_id").distinct()
    return lookup(
        emails.where("event_type != 'email_sent'"), sent_ids, "message_id", "left_anti"
    )


def _outcome_counts() -> list[Column]:
    return [
        expr("count(*) AS sent"),
        expr("count_if(bounces > 0) AS bounced"),
        expr("count_if(bounces = 0) AS delivered"),
        expr("count_if(bounces = 0 AND opens > 0) AS opened"),
        expr("count_if(bounces = 0 AND clicks > 0) AS clicked"),
        expr("count_if(bounces = 0 AND replies > 0) AS replied"),
    ]


def person_engagement(
    messages: DataFrame, suppressed: DataFrame, identity_map: DataFrame
) -> DataFrame:
    """Count each emailed person's messages, responses, and sends after any of their leads was suppressed.

    A lead missing from the identity map is treated as a separate person. `messages` must be cheap to recompute.
    """
    persons = identity_map.where("kind = 'lead'").selectExpr(
        "identifier AS lead_id", "person_key"
    )
    person_key = expr("coalesce(person_key, 'lead:' || lead_id) AS person_key")
    suppressions = (
        suppressed.join(persons, "lead_id", "left")
        .groupBy(person_key)
        .agg(F.min("suppressed_at").alias("stop"))
    )
    recipients = (
        messages.select("lead_id")
        .distinct()
        .join(persons, "lead_id", "left")
        .select("lead_id", person_key)
    )
    return (
        salted_lookup(
            messages,
            lookup(recipients, suppressions, "person_key"),
            "lead_id",
            spread_by="message_id",
        )
        .groupBy("person_key")
        .agg(
            count_distinct("lead_id").alias("mailed_leads"),
            *_outcome_counts(),
            F.max("sent_at").alias("last_sent_at"),
            F.min("stop").alias("suppressed_at"),
            expr("count_if(sent_at > stop) AS sent_after_stop"),
        )
        .drop("delivered")
    )


def campaign_engagement(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Report each campaign's bounce rate, and its open, click and reply rates among delivered messages."""
    counts = messages.groupBy("campaign_id").agg(*_outcome_counts())
    return with_channel(counts, campaigns).selectExpr(
        "campaign_id",
        "channel",
        *counts.columns[1:],
        "bounced / sent AS bounce_rate",
        "try_divide(opened, delivered) AS open_rate",
        "try_divide(clicked, delivered) AS click_rate",
        "try_divide(replied, delivered) AS reply_rate",
    )


def aggregate_flow_sends(events: DataFrame) -> DataFrame:
    """Return the number of `sends` and the earliest send time, `sent_at`, per lead, flow and step."""
    return (
        deduplicate_events(events, ["email_sent"], ["flow"], integers=["step"])
        .where("flow IS NOT NULL AND step IS NOT NULL")
        .groupBy("lead_id", "flow", "step")
        .agg(count("*").alias("sends"), F.min("event_time").alias("sent_at"))
    )


def flow_step_report(events: DataFrame) -> DataFrame:
    """Report send and lead counts, drop-off rate and average time to the next step for each flow step."""
    # Also emit each step's send time under the previous step, which pairs them without a window or a join.
    stack_sql = "stack(2, step, sends, sent_at, NULL, step - 1, NULL, NULL, sent_at) AS (step, sends, sent_at, next_at)"
    hours_to_next = micros_between(F.min("sent_at"), F.min("next_at")) / HOUR
    return (
        aggregate_flow_sends(events)
        .selectExpr("lead_id", "flow", stack_sql)
        .groupBy("lead_id", "flow", "step")
        .agg(
            F.sum("sends").alias("sends"),
            when(hours_to_next >= 0, hours_to_next).alias("hours_to_next"),
        )
        .where("sends IS NOT NULL")
        .groupBy("flow", "step")
        .agg(
            F.sum("sends").alias("sends"),
            count("*").alias("leads"),
            count("hours_to_next").alias("continued"),
            expr("(1 - count(hours_to_next) / count(*)) * 100 AS drop_off_pct"),
            avg("hours_to_next").alias("avg_hours_to_next"),
        )
    )


def is_suppression_event() -> Column:
    """Return a predicate for events that permanently suppress a lead. Requires the metadata field `bounce`."""
    return expr(
        "event_type = 'unsubscribe' OR event_type = 'email_bounce' AND bounce = 'hard'"
    )


def get_suppressed_leads(events: DataFrame) -> DataFrame:
    """Return the leads that unsubscribed or hard-bounced, with the time and `reason` of their first suppression."""
    return (
        with_metadata(
            filter_valid_events(events, ["unsubscribe", "email_bounce"]), "bounce"
        )
        .where(is_suppression_event())
        .withColumn(
            "reason",
            expr("if(event_type = 'unsubscribe', 'unsubscribe', 'hard_bounce')"),
        )
        .groupBy("lead_id")
        .agg(
            F.min("event_time").alias("suppressed_at"),
            expr("min_by(reason, struct(event_time, id)) AS reason"),
        )
    )


def suppression_list(events: DataFrame) -> DataFrame:
    """Return the leads from `get_suppressed_leads`, with the count and latest time of sends after suppression."""
    suppressions = materialize(get_suppressed_leads(events))
    sends = filter_lead_events(events, ["email_sent"])
    suppressed_lead_sends = salted_lookup(
        hash_metadata(sends),
        suppressions.drop("reason"),
        "lead_id",
        "inner",
        spread_by="id",
        measure_on=sends,
    )
    violations = (
        merge_duplicates(suppressed_lead_sends, measure_on=sends)
        .where("event_time > suppressed_at")
        .groupBy("lead_id")
        .agg(
            count("*").alias("sends_after"),
            F.max("event_time").alias("last_sent_after"),
        )
    )
    return suppressions.join(violations, "lead_id", "left").fillna(0, ["sends_after"])
