"""Collect scan and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def scanned_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of rows read per scan location, populated on exit. The event log is written to ``folder``."""
    sc = spark.sparkContext._jsc.sc()
    conf = sc.conf().clone()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_uri = spark._jvm.java.net.URI(folder.as_uri())
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", sc.applicationAttemptId(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    row_counts = Counter()
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (folder / "events").read_text().splitlines()))
    locations = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _iter_scans(event["sparkPlanInfo"])
    )
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in locations:
                    row_counts[locations[accumulator["ID"]]] += int(
                        accumulator["Update"]
                    )


@contextmanager
def shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield shuffle row counts, populated on exit: ``total`` rows written and the ``most`` read by any one task."""
    row_counts = Counter()
    with scanned_rows(spark, folder):
        yield row_counts
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            row_counts["total"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["most"] = max(
                row_counts["most"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )


def _iter_scans(node: dict) -> Iterator[tuple[int, str]]:
    if location := node["metadata"].get("Location"):
        accumulator_ids = {
            metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
        }
        yield accumulator_ids["number of output rows"], location
    for child in node["children"]:
        yield from _iter_scans(child)
