"""Helpers for configuring Spark sessions and inspecting query plans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame, SparkSession


def large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large inputs by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
