"""Streaming tables whose costs are updated as invoices and ledgers arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginmill.functions.numbers import difference, exact_sums, price_times_sum
from marginmill.functions.text import trim_whitespace
from marginmill.operators.costs import (
    OVERRIDE,
    cost_waterfall,
    last_costed_row,
    override_costs,
)
from marginmill.operators.invoices import invoice_costs
from marginmill.operators.lines import aggregate_lines, sales_lines
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    COST_OVERRIDES,
    CURRENCIES,
    MARGIN_TYPE,
    PRICE_TYPE,
    QUANTITY_SUM_TYPE,
    TableSchema,
    currency_column_name,
)
from marginmill.storage.scratch import stage
from marginmill.storage.versioned import VersionedTable
from marginmill.streaming.runner import foreach_batch_writer


class InvoiceCostStream:
    """Maintains the latest and weighted-average purchase price of each item.

    The batch aggregation runs unchanged as a stateful streaming aggregation, and updated items are upserted.
    """

    SCHEMA = TableSchema(
        "invoice_costs",
        {
            "item_code": "string",
            "line_count": "bigint",
            "latest_line_id": "bigint",
            "latest_price": PRICE_TYPE,
            "purchased_qty": QUANTITY_SUM_TYPE,
            "weighted_cost": PRICE_TYPE,
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(
            spark, path, self.SCHEMA, ["item_code"], self._newest
        )

    def writer(self, invoices: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(
            invoice_costs(invoices), self.path, self._upsert
        ).outputMode("update")

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates: DataFrame, _batch_no: int) -> None:
        # Merge a replayed batch instead of skipping it: the state store only commits when the batch is executed.
        self.table.merge(updates)

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        """Return the latest state for each item, identified by the highest ``line_count``."""
        return (
            states.groupBy("item_code")
            .agg(F.max_by(F.struct("*"), "line_count").alias("state"))
            .select("state.*")
        )


class SnapshotMarginStream:
    """Maintains sales and margin per month and item using that month's ledger, regardless of arrival order.

    The table stores each item's total sales and quantity with its last costed ledger row and its cost override.
    Margin is linear in those totals, so a late-arriving ledger reprices a month without rescanning its lines.
    """

    KEY = ("report_month", "currency", "item_code")
    SUMS = {
        "line_count": "bigint",
        "sales": AMOUNT_SUM_TYPE,
        "measured_sales": AMOUNT_SUM_TYPE,
        "measured_qty": QUANTITY_SUM_TYPE,
    }
    SCHEMA = TableSchema(
        "snapshot_margins",
        {
            "report_month": "date",
            "currency": "string",
            "item_code": "string",
            **SUMS,
            "ledger_row": f"struct<source_row:bigint,unit_cost:{PRICE_TYPE},cost_source:string>",
            "manual_cost": PRICE_TYPE,
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = VersionedTable(spark, path, self.SCHEMA, self.KEY, self._add_up)

    def writer(
        self, deliveries: DataFrame, snapshots: DataFrame, overrides: DataFrame | None
    ) -> DataStreamWriter:
        """Union both streams into one query so the table has a single writer and a single batch sequence."""
        manual_costs = override_costs(
            COST_OVERRIDES.empty(self.spark) if overrides is None else overrides
        )
        manual_costs = stage(
            manual_costs.selectExpr("currency", "item_code", "unit_cost AS manual_cost")
        )
        projected = deliveries.select(
            "delivery_ts", "item_code", "qty", "amount_idr", "amount_usd"
        )
        combined = projected.unionByName(snapshots, allowMissingColumns=True).filter(
            "item_code IS NOT NULL"
        )
        return foreach_batch_writer(
            combined, self.path, partial(self._apply_batch, manual=manual_costs)
        )

    def read(self) -> DataFrame:
        item_window = Window.partitionBy(
            "report_month", "currency", trim_whitespace("item_code")
        )
        margin = difference(
            "measured_sales", price_times_sum("unit_cost", "measured_qty")
        )
        return (
            self.table.read()
            .withColumn(
                "manual_cost",
                F.when(
                    F.count("ledger_row").over(item_window) == 0, F.col("manual_cost")
                ),
            )
            .filter("line_count > 0")
            .selectExpr(
                "*",
                "coalesce(ledger_row.unit_cost, manual_cost) AS unit_cost",
                f"if(manual_cost IS NOT NULL, '{OVERRIDE}', ledger_row.cost_source) AS cost_source",
            )
            .withColumn("margin", F.coalesce(margin, F.lit(0)).cast(MARGIN_TYPE))
            .select(
                *self.KEY, "line_count", "unit_cost", "cost_source", "sales", "margin"
            )
        )

    def _apply_batch(
        self, batch_df: DataFrame, batch_no: int, manual: DataFrame
    ) -> None:
        stack_args = ", ".join(
            f"'{currency}', {currency_column_name('amount', currency)}"
            for currency in CURRENCIES
        )
        sales = (
            aggregate_lines(sales_lines(batch_df))
            .selectExpr(
                "*", f"stack({len(CURRENCIES)}, {stack_args}) AS (currency, sales)"
            )
            .selectExpr(
                *self.KEY,
                "line_count",
                "sales",
                "if(qty IS NOT NULL, sales, null) AS measured_sales",
                "if(sales IS NOT NULL, qty, null) AS measured_qty",
            )
            .join(manual, ["currency", "item_code"], "left")
        )
        ledger_costs = (
            cost_waterfall(batch_df.filter("snapshot_month IS NOT NULL"))
            .withColumnRenamed("snapshot_month", "report_month")
            .groupBy(*self.KEY)
            .agg(last_costed_row("source_row").alias("ledger_row"))
            .filter("ledger_row IS NOT NULL")
        )
        self.table.merge(
            sales.unionByName(ledger_costs, allowMissingColumns=True), batch_no
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        cost_aggs = (F.max(name).alias(name) for name in ("ledger_row", "manual_cost"))
        return df.groupBy(*self.KEY).agg(*exact_sums(**self.SUMS), *cost_aggs)
