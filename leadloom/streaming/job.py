"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch writes."""

from __future__ import annotations

import json
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadloom.session import get_local_defaults, temporary_defaults
from leadloom.sources.files import Folder
from leadloom.sources.keyed import BucketPartitioning, TimePartitioning, KeyedTable
from leadloom.sources.tables import Declare, TableSet

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State never expires, so keep it on disk rather than on the heap and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Prevent queries that start concurrently from resetting each other's temporary config defaults.
_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that writes to one `TableSet` and stores its checkpoint under the same root.

    Spark replays the last micro-batch after a crash. Each batch id is committed atomically with
    its table changes, so a replay is detected and leaves the tables unchanged. Batch ids are
    scoped to a checkpoint, so the job fails if it is resumed from a different one.
    """

    name: str
    output_mode = "append"
    schemas: Mapping[str, str] = {}

    def __init__(self, tables: TableSet):
        self.tables = tables
        self._checkpoint = f"{tables.root}/_checkpoints/{self.name}"
        missing_tables = {
            name: Declare(schema)
            for name, schema in self.schemas.items()
            if name not in tables
        }
        if missing_tables:
            tables.commit(missing_tables)

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Define the job's streaming transformation."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        """Write one micro-batch in a single commit that includes the `progress` markers."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's committed output."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every` (e.g. `1 minute`), or `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
        )
        with _query_start_lock, temporary_defaults(
            source.sparkSession,
            _STATE_DEFAULTS | get_local_defaults(source.sparkSession),
        ):
            return writer.start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(source).awaitTermination()
        return self.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Folder(self.tables.spark, self._checkpoint).read_text("metadata")
        )["id"]
        query_marker = f"stream_of_{self.name}"
        batch_marker = f"last_batch_of_{self.name}"
        last_batch_id = self.tables.progress(batch_marker, -1)
        if self.tables.progress(query_marker, query_id) != query_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise RuntimeError(
                f"{self._checkpoint} is not the checkpoint that these tables were written from"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be computed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(
                _rebind_to_session(self.tables.spark, batch_df),
                {query_marker: query_id, batch_marker: batch_id},
            )


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts changed rows by `keys` into table `name`, partitioned by `layout`."""

    output_mode = "update"
    keys: tuple[str, ...]
    layout: BucketPartitioning | TimePartitioning

    def __init__(self, tables: TableSet):
        super().__init__(tables)
        self.table = KeyedTable(tables, self.name, self.keys, self.layout)

    def apply(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        self.tables.commit(self.table.update(batch_df), progress)

    def read(self) -> DataFrame:
        return self.table.read()


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to `spark`, because the streaming query's session disables adaptive query execution."""
    view_name = f"micro_batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
