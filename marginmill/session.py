"""SparkSession factory with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, shuffles with more than 2,000 partitions report average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one row per item, so use RocksDB to avoid being limited by executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One report compiles a few hundred code fragments; the default cache of 100 would recompile them each run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders repeat class lookups for every streaming query and every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("marginmill").config(
        map={**SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
