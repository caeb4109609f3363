"""Streaming feed ingestion into the store, with incrementally updated reports.

Each feed file must contain complete batches, since a batch is accepted or rejected as a unit. The
store supports one writer at a time, so run only one of these jobs per store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from leadloom.jobs.feed_load import LOAD_SCHEMAS, parse_new_deliveries, prepare_load
from leadloom.operators import kpis
from leadloom.operators.joins import materialize_for_join, lookup, union_by_name
from leadloom.session import materialize, observed
from leadloom.sources.inputs import stream_table
from leadloom.sources.keyed import BucketPartitioning, KeyedTable
from leadloom.sources.store import Store, PendingWrite
from leadloom.sources.tables import Change
from leadloom.streaming.job import StreamJob

# Running lead totals per campaign. Deal values at or above the limit are only counted, to avoid decimal overflow.
_SUM_COLUMN_TYPES = {
    "leads": "bigint",
    "won": "bigint",
    "valued": "bigint",
    "outsized": "bigint",
    "exact_sum": "decimal(38,12)",
}
_IS_OUTSIZED = "abs(nanvl(deal_value, 0)) >= 1e15"


def stream_feeds(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Union feeds into a single stream, with each record's feed name in the `feed` column."""
    return union_by_name(
        stream_table(spark, input_dir, name, files_per_batch).withColumn(
            "feed", lit(name)
        )
        for name in names
    )


class FeedJob(StreamJob):
    """Loads `feeds` from a `stream_feeds` stream into a store, skipping batches that were already loaded."""

    feeds: tuple[str, ...]
    schemas = LOAD_SCHEMAS

    def __init__(self, store: Store):
        super().__init__(store.tables)
        self.store = store

    def transform(self, source: DataFrame) -> DataFrame:
        return source

    def reports(
        self, writes: Mapping[str, PendingWrite]
    ) -> Mapping[str, Change | DataFrame]:
        """Return the report changes to commit with a batch's `writes`, which are keyed by feed name."""
        return {}

    def report_is_current(self) -> bool:
        """Return whether this job made the store's latest commit. If not, its report must be rebuilt."""
        return (
            self.tables.progress(f"last_commit_of_{self.name}") == self.tables.version
        )

    def apply(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        feeds = {name: batch_df.where(col("feed") == name) for name in self.feeds}
        load = prepare_load(self.store, parse_new_deliveries(self.store, feeds))
        progress = {
            **progress,
            **load.progress,
            f"last_commit_of_{self.name}": self.tables.version + 1,
        }
        self.store.commit(
            list(load.writes.values()),
            {**load.records, **self.reports(load.writes)},
            progress,
        )


class EventAppender(FeedJob):
    """Appends activity records to the log. Ids are assigned at commit time and never change."""

    name = "event_appender"
    feeds = ("event_feed",)

    def read(self) -> DataFrame:
        """Return the appended events, each with the `seq` of its source record."""
        return self.store.appended_events().select(
            "seq", *self.store.table("lead_events").columns
        )


class LiveFunnel(FeedJob):
    """Upserts lead records and updates the funnel report in the same commit."""

    name = "live_funnel"
    feeds = ("lead_feed",)

    def reports(
        self, writes: Mapping[str, PendingWrite]
    ) -> Mapping[str, Change | DataFrame]:
        lead_write = writes["lead_feed"]
        increments = lead_write.rows.selectExpr("stage", "1 AS count")
        decrements = lead_write.replaced.selectExpr("stage", "-1 AS count")
        return {
            self.name: kpis.funnel_from_counts(
                union_by_name([self.read(), increments, decrements])
            )
        }

    def read(self) -> DataFrame:
        if not self.report_is_current():
            return kpis.funnel_metrics(self.store.table("leads"))
        return self.tables.read(self.name)


class LiveCampaignRoi(FeedJob):
    """Upserts campaign and lead records and maintains ROI for every campaign with a non-null id.

    The report stores running totals per campaign, including campaigns with leads but no record yet.
    Each batch adds its leads and subtracts the rows they replace, avoiding a full scan of stored leads.
    Revenue is summed as a decimal so that rounding errors do not accumulate.
    """

    name = "live_campaign_roi"
    feeds = ("campaign_feed", "lead_feed")
    schemas = {
        **LOAD_SCHEMAS,
        name: "campaign_id string, channel string, spend double, revenue double, roi_pct double, is_stored boolean, "
        + ", ".join(map(" ".join, _SUM_COLUMN_TYPES.items())),
    }

    def __init__(self, store: Store):
        super().__init__(store)
        self._report = KeyedTable(
            self.tables, self.name, ["campaign_id"], BucketPartitioning("campaign_id")
        )

    def reports(
        self, writes: Mapping[str, PendingWrite]
    ) -> Mapping[str, Change | DataFrame]:
        campaign_write = writes["campaign_feed"]
        lead_write = writes["lead_feed"]
        if not self.report_is_current():
            return self._report.rewrite(
                _aggregate_campaign_roi(
                    _build_roi_deltas(campaign_write.result, lead_write.result),
                    lead_write.result,
                )
            )
        deltas = materialize(
            union_by_name(
                [
                    _build_roi_deltas(campaign_write.rows, lead_write.rows),
                    _build_lead_deltas(lead_write.replaced, sign=-1),
                ]
            )
        )
        affected_ids = materialize_for_join(deltas.select("campaign_id").distinct())
        previous_totals = lookup(
            self._report.around(deltas).rows, affected_ids, "campaign_id", "left_semi"
        )
        return self._report.update(
            _aggregate_campaign_roi(
                union_by_name([deltas, previous_totals]), lead_write.result
            )
        )

    def read(self) -> DataFrame:
        if not self.report_is_current():
            campaigns = self.store.table("campaigns").where("campaign_id IS NOT NULL")
            return kpis.roi_report(
                kpis.with_lead_totals(campaigns, self.store.table("leads")), False
            ).drop("name")
        output_cols = (
            "campaign_id",
            "channel",
            "spend",
            "leads",
            "won",
            "revenue",
            "roi_pct",
        )
        return self._report.read().where("is_stored").select(*output_cols)


def _build_roi_deltas(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    campaign_updates = campaigns.where("campaign_id IS NOT NULL").selectExpr(
        "campaign_id",
        "channel",
        "nanvl(spend, NULL) AS spend",
        "true AS is_stored",
        "true AS is_new",
    )
    return union_by_name([campaign_updates, _build_lead_deltas(leads, sign=1)])


def _build_lead_deltas(leads: DataFrame, sign: int) -> DataFrame:
    metric_exprs = {
        "leads": "int(lead_id IS NOT NULL)",
        "won": "converted",
        "valued": "int(nanvl(deal_value, NULL) IS NOT NULL)",
        "outsized": f"int({_IS_OUTSIZED})",
        "exact_sum": f"if({_IS_OUTSIZED}, NULL, try_cast(deal_value AS DECIMAL(28, 12)))",
    }
    signed_exprs = (f"{sign} * {expr} AS {name}" for name, expr in metric_exprs.items())
    return leads.where("campaign_id IS NOT NULL").selectExpr(
        "campaign_id", *signed_exprs
    )


def _aggregate_campaign_roi(deltas: DataFrame, all_leads: DataFrame) -> DataFrame:
    """Sum deltas by campaign and compute ROI. `all_leads` is scanned only if a deal is too large for the decimal sum."""
    sums = (
        F.expr(f"cast(zeroifnull(sum({name})) AS {data_type}) AS {name}")
        for name, data_type in _SUM_COLUMN_TYPES.items()
    )
    totals = deltas.groupBy("campaign_id").agg(
        F.expr("max(struct(is_new, is_stored, channel, spend)) latest"), *sums
    )
    totals, (outsized_count,) = observed(
        totals.select("*", "latest.*"), materialize, "count_if(outsized > 0)"
    )
    revenue = F.expr("if(valued > 0, double(exact_sum), NULL)")
    if outsized_count:
        outsized_revenue = (
            all_leads.where(_IS_OUTSIZED)
            .groupBy("campaign_id")
            .agg(F.sum("deal_value").alias("rest"))
        )
        totals = totals.join(outsized_revenue, "campaign_id", "left")
        revenue = revenue + zeroifnull("rest")
    metrics = {
        "roi_pct": kpis.roi_pct(),
        "revenue": col("revenue"),
        "spend": col("spend"),
    }
    return totals.withColumn("revenue", revenue).withColumns(
        {name: zeroifnull(expr) for name, expr in metrics.items()}
    )
