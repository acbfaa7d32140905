"""Tests for incremental tables: results are independent of batching, and merges are atomic and idempotent."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.plans.incremental import CustomerSums, LastKnownCosts, LatestDeliveries
from marginmill.schemas import (
    COST_OVERRIDES,
    CURRENCIES,
    DELIVERIES,
    LEDGER_SNAPSHOTS,
    TableSchema,
)
from marginmill.storage.versioned import VersionedTable
from tests.support.rows import make_records, count_stored_rows, table, values

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))


class TestVersionedTable:
    @staticmethod
    def tally(session, output) -> VersionedTable:
        def sum_counts(df: DataFrame) -> DataFrame:
            return (
                df.groupBy("id").agg(F.sum("times").alias("times")).filter("times != 0")
            )

        schema = TableSchema("tally", {"id": "bigint", "times": "bigint"})
        return VersionedTable(session, output, schema, ["id"], sum_counts)

    @staticmethod
    def batch(session, start: int, end: int, times: int = 1) -> DataFrame:
        return session.range(start, end).withColumn("times", F.lit(times))

    @pytest.fixture
    def numbers(self, spark, output):
        versioned_table = self.tally(spark, output)
        versioned_table.merge(self.batch(spark, 8, 12), batch_no=3)
        return versioned_table

    def test_merge_writes_only_batch_rows(self, spark, large_scale, numbers, output):
        numbers.merge(self.batch(spark, 11, 13))
        assert count_stored_rows(output) == 4 + 2
        for session in (spark, large_scale):
            assert values(self.tally(session, output).read()) == [
                (8, 1),
                (9, 1),
                (10, 1),
                (11, 2),
                (12, 1),
            ]
        assert numbers.read(as_of_batch=3).count() == 4

    def test_merge_can_delete_keys(self, spark, numbers):
        numbers.merge(self.batch(spark, 8, 10, times=-1))
        assert values(numbers.read(), "id") == [(10,), (11,)]

    def test_compacts_small_layers_without_rewriting_large_layer(self, spark, output):
        versioned_table = self.tally(spark, output)
        versioned_table.merge(self.batch(spark, 0, 50_000))
        for _ in range(9):
            versioned_table.merge(self.batch(spark, 0, 2))
        assert values(versioned_table.read().filter("id < 3")) == [
            (0, 10),
            (1, 10),
            (2, 1),
        ]
        assert (
            len({Path(file).parent for file in versioned_table.read().inputFiles()})
            <= 4
        )
        assert count_stored_rows(output) < 50_050
        assert len(versioned_table.superseded_folders()) == 8

    def test_failed_merge_preserves_previous_state(self, spark, numbers):
        failing_batch = self.batch(spark, 10, 13).withColumn(
            "id", F.expr("if(id = 12, raise_error('stop'), id)")
        )
        with pytest.raises(PySparkException):
            numbers.merge(failing_batch, batch_no=4)
        assert (numbers.read().count(), numbers.batch_numbers()) == (4, [3])
        numbers.merge(self.batch(spark, 12, 13), batch_no=4)
        assert numbers.read().count() == 5

    def test_skips_replayed_batch_and_rejects_out_of_order_batch(self, spark, numbers):
        numbers.merge(self.batch(spark, 8, 12), batch_no=3)
        assert values(numbers.read(), "times") == [(1,)] * 4
        with pytest.raises(ValueError, match="must rise"):
            numbers.merge(self.batch(spark, 0, 1), batch_no=2)


def test_keeps_latest_correction_regardless_of_merge_order(spark, output):
    def make_deliveries(*rows):
        return table(
            spark,
            DELIVERIES,
            make_records("delivery_no posted_ts amount_idr qty", *rows),
        )

    latest = LatestDeliveries(spark, output)
    corrections = make_deliveries(
        (1, "2026-06-20", None, 9), (1, "2026-06-20", 5, None)
    )
    for batch in (
        corrections,
        make_deliveries((1, "2026-06-01", 7, 1), (2, "2026-06-01", 8, 1)),
        corrections,
    ):
        latest.merge(batch)
    result_df = latest.read().selectExpr(
        "delivery_no", "day(first_posted_ts)", "day(posted_ts)", "amount_idr", "qty"
    )
    assert values(result_df) == [(1, 1, 20, 5, None), (2, 1, 1, 8, 1)]


def test_upsert_writes_only_batch_rows_and_keeps_null_keys(spark, output):
    latest = LatestDeliveries(spark, output)
    latest.merge(
        table(
            spark,
            DELIVERIES,
            [{"delivery_no": delivery_no} for delivery_no in range(0, 100_000, 500)],
        )
    )
    latest.merge(
        table(
            spark,
            DELIVERIES,
            make_records("delivery_no qty", (0, 1), (99_501, 1), (None, 1), (None, 2)),
        )
    )
    assert count_stored_rows(output) == 200 + 4
    assert latest.read().count() == 203


def test_ledger_cost_supersedes_override_and_stale_snapshot_is_ignored(spark, output):
    def make_snapshot(*rows):
        return table(
            spark,
            LEDGER_SNAPSHOTS,
            make_records("snapshot_month item_code unit_cost", *rows),
        )

    known_costs = LastKnownCosts(spark, output)
    overrides = table(
        spark,
        COST_OVERRIDES,
        make_records("item_code price_idr", ("B", "1"), ("C", "2")),
    )
    known_costs.merge(make_snapshot((MAY, "A", "50")), overrides)
    known_costs.merge(make_snapshot((JUNE, "A", "0"), (JUNE, "B ", "60")))
    known_costs.merge(make_snapshot((APRIL, "A", "40")), overrides)
    assert values(known_costs.read(), "item_code unit_cost cost_month") == [
        ("A", 50, MAY),
        ("B ", 60, JUNE),
        ("C", 2, None),
    ]


def test_late_arriving_lines_restate_only_affected_month(spark, example, output):
    def make_deliveries(*rows):
        return table(
            spark, DELIVERIES, make_records("delivery_ts buyer amount_idr", *rows)
        )

    sums = CustomerSums(spark, output)
    sums.add(
        make_deliveries(
            ("2026-04-01", "X", 1), ("2026-05-01", "X", 2), ("2026-05-01", "Y", 3)
        ),
        example.costs,
        batch_no=1,
    )
    for _ in range(2):
        sums.add(
            make_deliveries(("2026-05-09", "X", 10), ("2026-06-01", "X", 20)),
            example.costs,
            batch_no=2,
        )
    idr_df = sums.read().filter("currency = 'IDR'")
    assert values(
        idr_df, "report_month buyer sales sales_before added_lines change_kind"
    ) == [
        (APRIL, "X", 1, 1, 0, "unchanged"),
        (MAY, "X", 12, 2, 1, "updated"),
        (MAY, "Y", 3, 3, 0, "unchanged"),
        (JUNE, "X", 20, None, 1, "inserted"),
    ]
    assert count_stored_rows(output) == (3 + 2) * len(CURRENCIES)
