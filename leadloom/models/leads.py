"""Lead scoring models: conversion propensity and similarity to high-value customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, coalesce, col, expr, lit, try_divide

from leadloom.functions.times import (
    HOUR,
    parse_time,
    add_micros,
    time_literal,
    with_valid_time,
)
from leadloom.models.common import (
    ModelStore,
    ModelResult,
    evaluate_classifier,
    fit_classifier,
    with_prior,
    with_probability,
)
from leadloom.operators.customer_value import get_customer_lead_pairs
from leadloom.operators.emails import get_suppressed_leads
from leadloom.operators.events import (
    count_event_type,
    filter_lead_events,
    with_event_time,
)
from leadloom.operators.joins import (
    lookup,
    scalar_aggregate,
    salted_lookup,
    with_channel,
)
from leadloom.operators.segments import with_holdout
from leadloom.session import materialize
from leadloom.vocabulary import ENGAGEMENT_TYPES, HIGH_VALUE_SEGMENTS, OPEN_STAGES

# Stage changes are deliberately excluded to avoid target leakage.
_ACTIVITY_TYPES = (
    *ENGAGEMENT_TYPES,
    "email_sent",
    "email_bounce",
    "unsubscribe",
    "sales_call",
)
_FIRST_WEEK = 168 * HOUR


def _with_activity_counts(
    leads: DataFrame, campaigns: DataFrame, timestamped_events: DataFrame
) -> DataFrame:
    """Add each lead's channel and its event count per activity type."""
    counts = timestamped_events.groupBy("lead_id").agg(
        *(
            count_event_type(event_type).alias(event_type)
            for event_type in _ACTIVITY_TYPES
        )
    )
    return with_channel(leads, campaigns).join(counts, "lead_id", "left")


def _with_features(leads: DataFrame) -> DataFrame:
    """Add the `features` vector. Feature hashing handles channels that were not seen in training."""
    log_scaled = leads.withColumns(
        {
            event_type: expr(f"log1p(coalesce({event_type}, 0))")
            for event_type in _ACTIVITY_TYPES
        }
    )
    hashed = FeatureHasher(
        inputCols=["channel"], outputCol="channel_code", numFeatures=512
    ).transform(log_scaled)
    assembled = VectorAssembler(
        inputCols=[*_ACTIVITY_TYPES, "channel_code"], outputCol="features"
    ).transform(hashed)
    return assembled.drop(*_ACTIVITY_TYPES, "channel_code")


def build_first_week_features(
    campaigns: DataFrame, leads: DataFrame, events: DataFrame
) -> DataFrame:
    """Build each lead's features as of one week after `created`, with its conversion outcome as `label`."""
    labeled_leads = with_valid_time(
        leads.where("lead_id IS NOT NULL"), "created", parse_time("created_at")
    ).selectExpr(
        "lead_id", "campaign_id", "created", "bigint(if(converted > 0, 1, 0)) AS label"
    )
    cutoffs = labeled_leads.select(
        "lead_id", add_micros("created", _FIRST_WEEK).alias("week_ends")
    )
    lead_events = salted_lookup(
        filter_lead_events(events, _ACTIVITY_TYPES),
        cutoffs,
        "lead_id",
        "inner",
        spread_by="id",
    )
    return _with_activity_counts(
        labeled_leads,
        campaigns,
        with_event_time(lead_events).where("event_time < week_ends"),
    )


def score_conversion(lead_features: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's conversion `probability` to `build_first_week_features` output."""
    model = ModelStore(lead_features.sparkSession, model_path).load(
        LogisticRegressionModel
    )
    return with_probability(model, _with_features(lead_features))


def train_conversion_model(
    campaigns: DataFrame,
    leads: DataFrame,
    events: DataFrame,
    split_at: datetime,
    model_path: str,
) -> ModelResult:
    """Train on leads created before `split_at`, save the model, and score the remaining leads."""
    lead_features = materialize(build_first_week_features(campaigns, leads, events))
    is_training = col("created") < time_literal(split_at)
    store = ModelStore(leads.sparkSession, model_path)
    store.save(
        fit_classifier(
            _with_features(with_prior(lead_features.where(is_training))), penalty=0.01
        )
    )
    scored = score_conversion(lead_features.where(~is_training), model_path).select(
        "lead_id", "label", "probability"
    )
    store.report(evaluate_classifier(scored, "label"))
    return ModelResult(scored, store.quality())


def train_lookalike_model(
    campaigns: DataFrame,
    leads: DataFrame,
    events: DataFrame,
    identity_links: DataFrame,
    scored_customers: DataFrame,
    model_path: str,
    min_lift: float = 1.25,
) -> ModelResult:
    """Score open leads by similarity to *seeds*, the leads that became high-value customers.

    A classifier separates seeds from all other leads using channel and first-week activity only,
    since post-purchase activity does not help predict who will buy. Candidates are open,
    unconverted, not suppressed, not yet linked to a buyer, and have a valid creation timestamp.
    `lift` is a candidate's probability divided by the seed base rate, and `in_audience` flags a lift
    of at least `min_lift`. The `audience_lift` metric is computed on a 20% holdout set, as the seed
    rate among its `in_audience` leads divided by its overall seed rate.
    """
    buyers = (
        lookup(
            get_customer_lead_pairs(identity_links),
            scored_customers.select("customer_id", "segment"),
            "customer_id",
            "inner",
        )
        .groupBy("lead_id")
        .agg(bool_or(col("segment").isin(list(HIGH_VALUE_SEGMENTS))).alias("is_seed"))
    )
    is_candidate = col("stage").isin(list(OPEN_STAGES)) & expr(
        "(converted > 0) IS NOT TRUE AND is_seed IS NULL AND suppressed_at IS NULL"
    )
    lead_features = (
        build_first_week_features(campaigns, leads, events)
        .join(leads.select("lead_id", "stage", "converted"), "lead_id")
        .join(buyers, "lead_id", "left")
        .join(get_suppressed_leads(events), "lead_id", "left")
        .withColumns(
            {"label": expr("bigint(is_seed IS TRUE)"), "is_candidate": is_candidate}
        )
        .select(
            "lead_id", "stage", "channel", *_ACTIVITY_TYPES, "label", "is_candidate"
        )
    )
    lead_features = materialize(
        with_holdout(lead_features, share=0.2, seed=0, customer_col="lead_id")
    )

    store = ModelStore(leads.sparkSession, model_path)
    store.save(
        fit_classifier(
            _with_features(with_prior(lead_features.where("NOT in_holdout"))),
            penalty=0.01,
        )
    )
    scored = materialize(
        with_probability(
            store.load(LogisticRegressionModel), _with_features(lead_features)
        )
        .withColumn(
            "lift",
            try_divide("probability", scalar_aggregate(lead_features, avg("label"))),
        )
        .withColumn("in_audience", coalesce(col("lift") >= min_lift, lit(False)))
    )
    holdout = scored.where("in_holdout")
    lift = holdout.selectExpr(
        "try_divide(avg(label) FILTER (WHERE in_audience), avg(label)) AS audience_lift"
    )
    store.report(evaluate_classifier(holdout, "label") | lift.first().asDict())
    columns = "lead_id", "stage", "channel", "probability", "lift", "in_audience"
    return ModelResult(scored.where("is_candidate").select(*columns), store.quality())
