"""Spark session setup, shared scratch storage and lineage truncation that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

K = TypeVar("K")
V = TypeVar("V")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.leadloom.outputFolder"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with this library's defaults. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("leadloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, get_local_defaults(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the local-mode defaults: one shuffle partition per core instead of Spark's 200."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already configured and unset them on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder. On a cluster that folder would
    differ from machine to machine, so a missing setting is an error there.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/leadloom/{purpose}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique output path for a standard analysis, using scratch storage if no output folder is set."""
    folder = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    return (
        f"{folder.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:8]}"
        if folder
        else new_scratch_path(spark, purpose)
    )


def observed(
    rows: DataFrame, action: Callable[[DataFrame], V], *aggregates: str
) -> tuple[V, list[Any]]:
    """Run `action` and collect SQL aggregate metrics in the same pass. The action must compute all `rows`."""
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(expr(aggregate).alias(aggregate) for aggregate in aggregates)
        )
    )
    metrics = observation.get
    return result, [metrics[aggregate] for aggregate in aggregates]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that multiple downstream branches don't recompute it."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently using `materialize`."""
    actions = {index: partial(materialize, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, actions).values())


def materialize_as_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet folder and read it back.

    Prefer this to `materialize` in loops: a checkpoint inherits the size estimate of its plan, which
    compounds with every join, whereas files give the planner accurate size statistics.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as a scratch table so that downstream reads benefit from column pruning."""
    return materialize_as_table(rows, new_scratch_path(rows.sparkSession, purpose))


def stage_with_metrics(
    rows: DataFrame, purpose: str, *aggregates: str
) -> tuple[DataFrame, list[Any]]:
    """Stage `rows` and collect SQL aggregate metrics during the write."""
    return observed(rows, partial(stage, purpose=purpose), *aggregates)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as their query ends. Use for blocks where every step writes to a table."""
    return temporary_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=min(len(actions), 8)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
