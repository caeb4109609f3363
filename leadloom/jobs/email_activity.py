"""Job that validates raw events and publishes email engagement and opt-outs per person."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from leadloom.jobs.activity import partition_by_day
from leadloom.jobs.feed_load import load_feeds
from leadloom.operators import emails
from leadloom.operators.events import clean_event_log, get_rejected_events
from leadloom.operators.identity import PERSONAL_KINDS, stitch
from leadloom.session import materialize, observed, run_concurrently, stage
from leadloom.sources.inputs import read_table
from leadloom.sources.store import Store
from leadloom.sources.tables import TableSet


def run_email_activity(
    spark: SparkSession, input_folder: str, store_path: str, output_path: str
) -> TableSet:
    """Append new event batches to the store's event log, and atomically replace all outputs.

    A new store is seeded from the input folder's `lead_events`. Rejected batches are quarantined in
    the store, and rows without a lead or a valid timestamp in the output. Nothing is published
    unless the clean and quarantined output counts reconcile with the event log's row count.
    """
    store = Store(spark, store_path).start_from(input_folder, "lead_events")
    links = read_table(spark, input_folder, "identity_links")
    setup_tasks = {
        "load": partial(
            load_feeds,
            store,
            {"event_feed": read_table(spark, input_folder, "event_feed")},
        ),
        "stitch": lambda: stage(stitch(links, PERSONAL_KINDS), "identity-map"),
    }
    identity_map = run_concurrently(spark, setup_tasks)["stitch"]
    events = store.table("lead_events")

    results = run_concurrently(
        spark,
        {
            "clean": partial(
                observed,
                clean_event_log(events),
                materialize,
                "coalesce(sum(copies), 0)",
            ),
            "unusable": partial(
                observed, get_rejected_events(events), materialize, "count(1)"
            ),
            "emails": partial(materialize, emails.email_events(events)),
            "stops": lambda: materialize(emails.suppression_list(events)),
            "rows": events.count,
        },
    )
    (clean_events, (valid_count,)), (rejected_events, (rejected_count,)) = (
        results["clean"],
        results["unusable"],
    )
    if valid_count + rejected_count != results["rows"]:
        raise RuntimeError(
            f"{valid_count} clean and {rejected_count} quarantined rows don't add up to {results['rows']}"
        )

    messages = stage(emails.aggregate_messages(results["emails"]), "messages")
    return TableSet(spark, output_path).commit(
        {
            "events": partition_by_day(clean_events),
            "quarantine": rejected_events,
            "messages": messages,
            "responses_without_send": emails.responses_without_send(results["emails"]),
            "suppression_list": results["stops"],
            "identity_map": identity_map,
            "persons": emails.person_engagement(
                messages, results["stops"], identity_map
            ),
        }
    )
