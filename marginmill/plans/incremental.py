"""Tables that are updated incrementally instead of being fully rebuilt.

Each batch writes only its own rows and commits atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginmill.functions.cases import any_null, first_matching_label
from marginmill.functions.numbers import difference
from marginmill.functions.text import trim_whitespace
from marginmill.operators.costs import (
    OVERRIDE,
    cost_waterfall,
    last_costed_row,
    override_costs,
)
from marginmill.operators.lines import line_margins, margin_sums
from marginmill.operators.quality import LINE_KEY
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    DELIVERIES,
    MARGIN_TYPE,
    PRICE_TYPE,
    TableSchema,
    require_columns,
)
from marginmill.storage.versioned import VersionedTable


class LatestDeliveries:
    """The latest version of each delivery line, regardless of duplicate or out-of-order exports.

    Rows with a null document or line number cannot be matched by key, so they are deduplicated by content.
    """

    SCHEMA = TableSchema(
        "latest_deliveries", {**DELIVERIES.columns, "first_posted_ts": "timestamp_ntz"}
    )
    # Versions of a line are compared on these columns in order; the greatest is kept.
    PRECEDENCE = (
        "posted_ts",
        "amount_idr",
        "amount_usd",
        "qty",
        "delivery_ts",
        "item_code",
        "buyer",
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA, LINE_KEY, self._latest)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert new and corrected delivery lines. The merge is idempotent."""
        require_columns(deliveries, [*LINE_KEY, "posted_ts"], DELIVERIES.name)
        self.table.merge(
            DELIVERIES.conform(deliveries).withColumn(
                "first_posted_ts", F.col("posted_ts")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _latest(self, versions: DataFrame) -> DataFrame:
        other_columns = [
            name
            for name in DELIVERIES.columns
            if name not in (*LINE_KEY, *self.PRECEDENCE)
        ]
        payload = F.struct(*self.PRECEDENCE, *other_columns)
        return (
            versions.groupBy(
                *LINE_KEY, F.when(any_null(LINE_KEY), F.sha2(F.to_json(payload), 256))
            )
            .agg(
                F.max(payload).alias("latest"),
                F.min("first_posted_ts").alias("first_posted_ts"),
            )
            .select(*LINE_KEY, "latest.*", "first_posted_ts")
        )


class LastKnownCosts:
    """Each item's latest available ledger snapshot cost, falling back to its override if there is none.

    Merges are idempotent and order-independent.
    """

    SCHEMA = TableSchema(
        "last_known_costs",
        {
            "currency": "string",
            "item_code": "string",
            "unit_cost": PRICE_TYPE,
            "cost_source": "string",
            "cost_month": "date",
            "source_row": "bigint",
            "trimmed_code": "string",
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        # Key on the trimmed code so that a ledger cost supersedes its override even if their whitespace differs.
        self.table = VersionedTable(
            spark, path, self.SCHEMA, ["currency", "trimmed_code"], self._newest
        )

    def merge(self, snapshots: DataFrame, overrides: DataFrame | None = None) -> None:
        """Upsert costs from one or more snapshots. Pass ``overrides`` with the first merge."""
        costs = (
            cost_waterfall(snapshots.withColumnRenamed("snapshot_month", "cost_month"))
            .filter("item_code IS NOT NULL")
            .groupBy("currency", "item_code")
            .agg(last_costed_row("cost_month", "source_row").alias("last"))
            .filter("last IS NOT NULL")
            .select("currency", "item_code", "last.*")
        )
        if overrides is not None:
            costs = costs.unionByName(
                override_costs(overrides), allowMissingColumns=True
            )
        self.table.merge(costs.withColumn("trimmed_code", trim_whitespace("item_code")))

    def read(self) -> DataFrame:
        return self.table.read().drop("source_row", "trimmed_code")

    @staticmethod
    def _newest(costs: DataFrame) -> DataFrame:
        group_keys = ["currency", "item_code", "trimmed_code"]
        latest_cost = F.expr(
            "max(struct(cost_month, source_row, unit_cost, cost_source)) AS newest"
        )
        return (
            costs.groupBy(*group_keys)
            .agg(latest_cost)
            .select(*group_keys, "newest.*")
            .withColumn(
                "spellings",
                F.count("*").over(Window.partitionBy("currency", "trimmed_code")),
            )
            .filter(f"cost_source != '{OVERRIDE}' OR spellings = 1")
        )


class CustomerSums:
    """Incrementally aggregated monthly sales and margin per buyer, including late-arriving lines for any month."""

    KEY = ("report_month", "currency", "buyer")
    SCHEMA = TableSchema(
        "customer_sums",
        {
            "report_month": "date",
            "currency": "string",
            "buyer": "string",
            "sales": AMOUNT_SUM_TYPE,
            "costed_sales": AMOUNT_SUM_TYPE,
            "margin": MARGIN_TYPE,
            "first_batch": "bigint",
            "last_added": f"struct<batch_no:bigint,lines:bigint,sales:{AMOUNT_SUM_TYPE},margin:{MARGIN_TYPE}>",
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA, self.KEY, self._add_up)

    def add(self, deliveries: DataFrame, costs: DataFrame, batch_no: int) -> None:
        """Add a batch of lines to the totals. Batch numbers must increase; already applied batches are skipped."""
        batch_sums = (
            line_margins(deliveries.filter("buyer IS NOT NULL"), costs)
            .groupBy(*self.KEY)
            .agg(
                *margin_sums(),
                F.count("*").alias("lines"),
                F.expr(f"{batch_no}L AS batch_no"),
            )
            .selectExpr(
                "*",
                "batch_no AS first_batch",
                "struct(batch_no, lines, sales, margin) AS last_added",
            )
        )
        self.table.merge(batch_sums, batch_no)

    def read(self) -> DataFrame:
        """Return the totals before and after the latest batch, with each row's ``change_kind`` for that batch."""
        last_batch = max(self.table.batch_numbers(), default=0)
        is_new = F.col("first_batch") == last_batch
        is_changed = F.col("last_added.batch_no") == last_batch
        measures = ("lines", "sales", "margin")
        deltas = {
            name: F.when(is_changed, F.col("last_added")[name]).otherwise(0)
            for name in measures
        }
        return self.table.read().select(
            *self.KEY,
            "sales",
            "costed_sales",
            "margin",
            F.when(~is_new, F.col("sales") - deltas["sales"])
            .cast(AMOUNT_SUM_TYPE)
            .alias("sales_before"),
            F.when(~is_new, difference("margin", deltas["margin"])).alias(
                "margin_before"
            ),
            deltas["lines"].alias("added_lines"),
            first_matching_label(
                {"inserted": is_new, "updated": is_changed}, otherwise="unchanged"
            ).alias("change_kind"),
        )

    def _add_up(self, partial_sums: DataFrame) -> DataFrame:
        batch_metadata = F.min("first_batch").alias("first_batch"), F.max(
            "last_added"
        ).alias("last_added")
        return partial_sums.groupBy(*self.KEY).agg(*margin_sums(), *batch_metadata)
