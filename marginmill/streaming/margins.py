"""Streaming views of delivery lines joined to a static cost table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginmill.functions.cases import first_matching_label
from marginmill.functions.numbers import exact_sums
from marginmill.functions.text import trim_whitespace
from marginmill.operators.costs import with_trimmed_codes
from marginmill.operators.lines import (
    OUTLIER_THRESHOLD,
    coverage,
    line_margins,
    margin_above,
    margin_rate,
    margin_sums,
    pooled_margins,
    sales_lines,
)
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    BASE_CURRENCY,
    MARGIN_TYPE,
    PRICE_TYPE,
    QUANTITY_SUM_TYPE,
    TableSchema,
)
from marginmill.storage.output import read_or_empty
from marginmill.storage.scratch import stage
from marginmill.storage.versioned import VersionedTable
from marginmill.streaming.runner import foreach_batch_writer


class BrandMarginStream:
    """Maintains month-to-date sales, margin and coverage per brand."""

    KEY = ("report_month", "currency", "brand")
    SCHEMA = TableSchema(
        "brand_margins",
        {
            "report_month": "date",
            "currency": "string",
            "brand": "string",
            "line_count": "bigint",
            "last_posted_ts": "timestamp_ntz",
            "sales": AMOUNT_SUM_TYPE,
            "costed_sales": AMOUNT_SUM_TYPE,
            "margin": MARGIN_TYPE,
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(spark, path, self.SCHEMA, self.KEY, self._sum)

    def writer(self, deliveries: DataFrame, costs: DataFrame) -> DataStreamWriter:
        projected = deliveries.select(
            "delivery_ts",
            "posted_ts",
            "brand",
            "item_code",
            "qty",
            "amount_idr",
            "amount_usd",
        )
        return foreach_batch_writer(
            projected, self.path, partial(self.apply_batch, costs=stage(costs))
        )

    def apply_batch(
        self, deliveries: DataFrame, batch_no: int, costs: DataFrame
    ) -> None:
        margins = pooled_margins(
            deliveries,
            costs,
            ["brand"],
            also=[F.max("posted_ts").alias("last_posted_ts")],
        )
        self.table.merge(margins, batch_no)

    def read(self) -> DataFrame:
        return self.table.read().select("*", margin_rate(), coverage())

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.KEY).agg(
            *exact_sums(line_count="bigint"),
            F.max("last_posted_ts").alias("last_posted_ts"),
            *margin_sums(),
        )


class UncoveredWatchlist:
    """Tracks the trimmed item codes that have been sold without a cost in the base currency."""

    SCHEMA = TableSchema(
        "uncovered_watchlist",
        {
            "item_code": "string",
            "line_count": "bigint",
            "qty": QUANTITY_SUM_TYPE,
            "sales_idr": AMOUNT_SUM_TYPE,
            "first_posted_ts": "timestamp_ntz",
            "last_posted_ts": "timestamp_ntz",
            "first_delivery_ts": "timestamp_ntz",
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(spark, path, self.SCHEMA, ["item_code"], self._sum)

    def writer(self, deliveries: DataFrame, costs: DataFrame) -> DataStreamWriter:
        covered_codes = with_trimmed_codes(
            costs.filter(F.col("currency") == BASE_CURRENCY)
        ).select("item_code")
        projected = deliveries.select(
            "delivery_ts", "posted_ts", "item_code", "qty", "amount_idr"
        )
        return foreach_batch_writer(
            projected,
            self.path,
            partial(self.apply_batch, covered_codes=stage(covered_codes)),
        )

    def apply_batch(
        self, deliveries: DataFrame, batch_no: int, covered_codes: DataFrame
    ) -> None:
        lines = sales_lines(deliveries.filter("item_code IS NOT NULL")).withColumn(
            "item_code", trim_whitespace("item_code")
        )
        sales = lines.selectExpr(
            "item_code",
            "1 AS line_count",
            "qty",
            "amount_idr AS sales_idr",
            "posted_ts AS first_posted_ts",
            "posted_ts AS last_posted_ts",
            "delivery_ts AS first_delivery_ts",
        )
        uncovered = self._sum(sales).join(covered_codes, "item_code", "left_anti")
        self.table.merge(uncovered, batch_no)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _sum(df: DataFrame) -> DataFrame:
        return df.groupBy("item_code").agg(
            *exact_sums(
                line_count="bigint", qty=QUANTITY_SUM_TYPE, sales_idr=AMOUNT_SUM_TYPE
            ),
            F.min("first_posted_ts").alias("first_posted_ts"),
            F.max("last_posted_ts").alias("last_posted_ts"),
            F.min("first_delivery_ts").alias("first_delivery_ts"),
        )


class MarginAlertStream:
    """Maintains an append-only table of base-currency margin anomalies, with one alert per line and alert kind.

    Each batch is deduplicated against the table before it is appended. This makes writes idempotent for both
    duplicate exports and replayed batches, without unbounded state on the executors.
    """

    KEY = ("delivery_no", "line_no", "item_code", "alert_kind")
    SCHEMA = TableSchema(
        "alerts",
        {
            "delivery_no": "bigint",
            "line_no": "int",
            "item_code": "string",
            "alert_kind": "string",
            "unit_cost": PRICE_TYPE,
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def writer(self, deliveries: DataFrame, costs: DataFrame) -> DataStreamWriter:
        static_costs = stage(costs.filter(F.col("currency") == BASE_CURRENCY))
        projected = deliveries.select(
            "delivery_no", "line_no", "delivery_ts", "item_code", "qty", "amount_idr"
        )
        return foreach_batch_writer(
            projected,
            self.path,
            lambda batch_df, _: self.apply_batch(batch_df, static_costs),
        )

    def apply_batch(self, deliveries: DataFrame, costs: DataFrame) -> None:
        batch_alerts = (
            line_margins(deliveries, costs, currencies=[BASE_CURRENCY])
            .withColumn("alert_kind", self._kind())
            .filter("alert_kind IS NOT NULL")
            .select(*self.SCHEMA.columns)
            .distinct()
            .persist()
        )
        try:
            min_delivery_no, max_delivery_no = batch_alerts.agg(
                F.min("delivery_no"), F.max("delivery_no")
            ).first()
            if min_delivery_no is not None:
                # The range filter lets the scan skip files that only hold alerts for other deliveries.
                existing_alerts = self.read().filter(
                    F.col("delivery_no").between(min_delivery_no, max_delivery_no)
                )
                new_alerts = batch_alerts.join(
                    existing_alerts, list(self.KEY), "left_anti"
                )
                new_alerts.hint("rebalance").write.mode("append").parquet(
                    f"{self.path}/{self.SCHEMA.name}"
                )
        finally:
            batch_alerts.unpersist()

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.SCHEMA)

    @staticmethod
    def _kind() -> Column:
        return first_matching_label(
            {
                "above_half": margin_above(OUTLIER_THRESHOLD),
                "below_cost": F.expr("sign(margin) * sign(sales) < 0"),
            }
        )
