"""A streaming watchlist of sales with missing costs, updated as the ledger is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginmill.functions.cases import first_matching_label
from marginmill.functions.numbers import exact_sums
from marginmill.operators.costs import (
    cost_waterfall,
    valid_override_prices,
    with_trimmed_codes,
)
from marginmill.operators.lines import sales_lines
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    BASE_CURRENCY,
    PRICE_TYPE,
    QUANTITY_SUM_TYPE,
    TableSchema,
)
from marginmill.storage.scratch import stage, workspace
from marginmill.storage.versioned import VersionedTable
from marginmill.streaming.runner import foreach_batch_writer

OPEN = "open"
CLOSED_BY_LEDGER = "closed_by_ledger"
CLOSED_BY_OVERRIDE = "closed_by_override"


class RepairWatchlist:
    """Tracks sales with no base-currency cost in their month's ledger, with one entry per month and trimmed item code.

    An entry is closed by the first later ledger with a cost for the item, falling back to a cost override. It is
    retracted if a cost arrives for its own month's ledger. Sales, ledgers and overrides may arrive in any order.

    The facts table holds one row per item and month, plus a null-month row for the item's cost override. Each batch
    is merged into the facts, entries are recomputed for the affected items, and only changed entries are written.
    """

    KEY = ["report_month", "item_code"]
    SUMS = {
        "line_count": "bigint",
        "qty": QUANTITY_SUM_TYPE,
        "sales_idr": AMOUNT_SUM_TYPE,
    }
    _SOLD = {"report_month": "date", "item_code": "string", **SUMS}
    FACTS = TableSchema(
        "facts", {**_SOLD, "cost": f"struct<source_row:bigint,unit_cost:{PRICE_TYPE}>"}
    )
    ENTRIES = TableSchema(
        "entries",
        {
            **_SOLD,
            "status": "string",
            "fixed_month": "date",
            "unit_cost": PRICE_TYPE,
            "batch_no": "bigint",
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.facts = VersionedTable(
            spark, f"{path}/{self.FACTS.name}", self.FACTS, self.KEY, self._add_up
        )
        self.entries = VersionedTable(
            spark, f"{path}/{self.ENTRIES.name}", self.ENTRIES, self.KEY, self._newest
        )

    def writer(
        self, deliveries: DataFrame, snapshots: DataFrame, overrides: DataFrame | None
    ) -> DataStreamWriter:
        """Union the streams into one query so the tables have a single writer and a single batch sequence."""
        is_base_currency = F.col("currency") == BASE_CURRENCY
        sales = sales_lines(deliveries).selectExpr(
            *self.KEY, "1L AS line_count", "qty", "amount_idr AS sales_idr"
        )
        ledger_costs = cost_waterfall(
            snapshots.filter(is_base_currency & F.isnotnull("snapshot_month"))
        ).selectExpr(
            "snapshot_month AS report_month",
            "item_code",
            "if(unit_cost > 0, struct(source_row, unit_cost), null) AS cost",
        )
        facts = sales.unionByName(ledger_costs, allowMissingColumns=True)
        if overrides is not None:
            prices = valid_override_prices(overrides, [BASE_CURRENCY]).filter(
                is_base_currency
            )
            manual_costs = prices.selectExpr(
                "item_code", "struct(source_row, price AS unit_cost) AS cost"
            )
            facts = facts.unionByName(manual_costs, allowMissingColumns=True)
        return foreach_batch_writer(
            with_trimmed_codes(facts.filter("item_code IS NOT NULL")),
            self.path,
            self.apply_batch,
        )

    def apply_batch(self, facts: DataFrame, batch_no: int) -> None:
        """Update both tables. Each skips committed batches, so a replay recovers from a failure between the merges."""
        with workspace(self.spark):
            new_facts = stage(
                self._add_up(facts).filter("line_count > 0 OR cost IS NOT NULL")
            )
            self.facts.merge(new_facts, batch_no)
            affected_items = new_facts.select("item_code")
            recomputed = self._judge(
                self.facts.read().join(affected_items, "item_code", "left_semi")
            )
            existing = self.read().join(affected_items, "item_code", "left_semi")
            self.entries.merge(
                self._changes(existing, recomputed).withColumn(
                    "batch_no", F.lit(batch_no)
                ),
                batch_no,
            )

    def read(self) -> DataFrame:
        """Return the open and closed entries. Retracted entries are stored as tombstones with a null status."""
        return self.entries.read().filter("status IS NOT NULL").drop("batch_no")

    def _judge(self, facts: DataFrame) -> DataFrame:
        """Compute watchlist entries. ``facts`` must be complete for each item, with at most one row per month."""
        item_window = Window.partitionBy("item_code").orderBy(
            F.desc_nulls_first("report_month")
        )
        repair_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
        ledger_month = "if(cost IS NOT NULL, report_month, null)"
        repair_columns = {
            "fixed_month": F.expr(f"min({ledger_month})").over(repair_window),
            "ledger_cost": F.expr(f"min_by(cost.unit_cost, {ledger_month})").over(
                repair_window
            ),
            "manual_cost": F.expr(
                "max(if(report_month IS NULL, cost.unit_cost, null))"
            ).over(repair_window),
        }
        status_conditions = {
            CLOSED_BY_LEDGER: F.isnotnull("ledger_cost"),
            CLOSED_BY_OVERRIDE: F.isnotnull("manual_cost"),
        }
        return (
            facts.withColumns(repair_columns)
            .filter("line_count > 0 AND cost IS NULL")
            .select(
                *self._SOLD,
                first_matching_label(status_conditions, OPEN).alias("status"),
                "fixed_month",
                F.coalesce("ledger_cost", "manual_cost").alias("unit_cost"),
            )
        )

    def _changes(self, existing: DataFrame, recomputed: DataFrame) -> DataFrame:
        """Return new and updated entries, plus key-only tombstones for entries that no longer apply."""
        state = F.struct(*(name for name in recomputed.columns if name not in self.KEY))
        old = existing.select(*self.KEY, state.alias("old"))
        new = recomputed.select(*self.KEY, state.alias("new"))
        return (
            old.join(new, self.KEY, "full")
            .filter("NOT (old <=> new)")
            .select(*self.KEY, "new.*")
        )

    def _add_up(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*self.KEY).agg(
            *exact_sums(**self.SUMS), F.max("cost").alias("cost")
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy(*self.KEY)
            .agg(F.max_by(F.struct("*"), "batch_no").alias("entry"))
            .select("entry.*")
        )
