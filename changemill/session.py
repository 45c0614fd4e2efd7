"""SparkSession setup and helpers for concurrent jobs and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyspark
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write accepted and rejected changes concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Progress bars would corrupt the JSON log lines.
    "spark.ui.showConsoleProgress": "false",
}

KAFKA_CONNECTOR_CONF = {
    "spark.jars.packages": f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
}

_MAX_PARALLEL_JOBS = 8


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Sizing, such as shuffle partitions, is left to the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to make use of idle cores.

    The jobs inherit the caller's job group, so stopping a stream cancels them. Waits for every job to finish
    before returning or raising.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so partitions are recomputed on executor loss."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
