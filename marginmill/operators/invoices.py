"""Costs from purchase invoices, and the invoice defects that make them less reliable than ledger costs.

Invoices are priced in the base currency. Freight and duty are booked under the same item code as the goods.
A cancellation is a line with a negative quantity or price, and has no reference to the original purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marginmill.functions.cases import first_matching_label
from marginmill.functions.months import month_of
from marginmill.functions.numbers import (
    difference,
    exact_sum,
    exact_sums,
    compute_unit_price,
    price_times_sum,
)
from marginmill.operators.lines import margin_sums, sales_lines
from marginmill.scale.joins import lookup_join
from marginmill.scale.ordering import SLICE_COLUMN, with_running_totals
from marginmill.schemas import MARGIN_TYPE, QUANTITY_SUM_TYPE
from marginmill.storage.scratch import checkpoint, stage

IS_PURCHASE = "qty > 0 AND unit_price > 0"
LINE_KINDS = ("incomplete", "cancellation", "zero", "cheap", "normal")


def latest_line() -> Column:
    """Return an aggregate for the latest line's date, ID and price. Null dates sort first; the ID breaks ties."""
    return F.expr("max(struct(invoice_date, line_id, unit_price))")


def latest_invoice_cost(invoices: DataFrame) -> DataFrame:
    """Cost each item at the price of its latest line, even if that line is a cancellation or has a null price."""
    return (
        invoices.filter("item_code IS NOT NULL")
        .groupBy("item_code")
        .agg(latest_line().alias("latest"))
        .selectExpr(
            "item_code",
            "latest.line_id",
            "latest.invoice_date",
            "latest.unit_price AS unit_cost",
        )
    )


def weighted_invoice_cost(invoices: DataFrame) -> DataFrame:
    """Cost each item at the quantity-weighted average price of its lines with positive quantity and price."""
    return (
        invoices.filter(f"item_code IS NOT NULL AND {IS_PURCHASE}")
        .withColumn("amount", F.expr("qty * unit_price"))
        .groupBy("item_code")
        .agg(
            F.count("*").alias("line_count"),
            *exact_sums(qty=QUANTITY_SUM_TYPE, amount=MARGIN_TYPE),
        )
        .withColumn("unit_cost", compute_unit_price("amount", "qty"))
    )


def invoice_costs(invoices: DataFrame) -> DataFrame:
    """Compute each item's latest and weighted average cost in one aggregation. Supports streaming input."""
    return (
        invoices.filter("item_code IS NOT NULL")
        .groupBy("item_code")
        .agg(
            F.count("*").alias("line_count"),
            latest_line().alias("latest"),
            exact_sum(F.expr(f"if({IS_PURCHASE}, qty, null)"), QUANTITY_SUM_TYPE).alias(
                "purchased_qty"
            ),
            exact_sum(
                F.expr(f"if({IS_PURCHASE}, qty * unit_price, null)"), MARGIN_TYPE
            ).alias("amount"),
        )
        .select(
            "item_code",
            "line_count",
            F.col("latest.line_id").alias("latest_line_id"),
            F.col("latest.unit_price").alias("latest_price"),
            "purchased_qty",
            compute_unit_price("amount", "purchased_qty").alias("weighted_cost"),
        )
    )


def classify_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Group lines by item, price and ``kind``, with their count, quantity, latest line and item median price.

    A purchase below half the median is ``cheap``: most likely freight or duty. The median is exact (the lower
    median for an even count) and is computed from running counts to avoid collecting an item's prices in one task.
    """
    kind = first_matching_label(
        {
            "incomplete": F.expr("qty IS NULL OR unit_price IS NULL"),
            "cancellation": F.expr("qty < 0 OR unit_price < 0"),
            "zero": F.expr("qty = 0 OR unit_price = 0"),
        },
        otherwise="normal",
    )
    prices = checkpoint(
        invoices.filter("item_code IS NOT NULL")
        .groupBy("item_code", "unit_price", kind.alias("kind"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("qty").alias("qty"),
            latest_line().alias("latest"),
        )
    )
    purchases = prices.filter("kind = 'normal'").select(
        "item_code", "unit_price", "line_count"
    )
    medians = stage(
        with_running_totals(purchases, ["item_code"], ["unit_price"], ["line_count"])
        .filter(
            "(total_line_count + 1) DIV 2 BETWEEN running_line_count - line_count + 1 AND running_line_count"
        )
        .selectExpr("item_code", "unit_price AS median_price")
    )
    is_cheap = "kind = 'normal' AND unit_price * 2 < median_price"
    return lookup_join(prices, medians, ["item_code"]).withColumn(
        "kind", F.expr(f"if({is_cheap}, 'cheap', kind)")
    )


def invoice_defects_by_item(invoices: DataFrame) -> DataFrame:
    """Count each item's lines by kind, and report the kind of the line used for latest-invoice costing."""
    counts = (
        F.expr(f"sum(if(kind = '{kind}', line_count, 0)) AS {kind}_lines")
        for kind in LINE_KINDS
    )
    return (
        classify_invoice_lines(invoices)
        .groupBy("item_code", "median_price")
        .agg(*counts, F.max_by("kind", "latest").alias("latest_kind"))
    )


def cancellation_pairs(invoices: DataFrame) -> DataFrame:
    """Match each cancellation to the latest unmatched prior purchase by supplier, item, quantity and price.

    This is bracket matching. Purchases open and cancellations close, the running balance gives each line a
    depth, and a cancellation matches the previous line at the same depth. Lines are first matched within
    their slice of the sort order; only the first and last line per depth and slice are matched across slices.
    """
    match_keys = ["supplier_name", "item_code", "qty", "unit_price"]
    lines = invoices.filter(
        "qty IS NOT NULL AND unit_price IS NOT NULL AND least(qty, unit_price) != 0"
    ).selectExpr(
        "supplier_name",
        "item_code",
        "abs(qty) AS qty",
        "abs(unit_price) AS unit_price",
        "invoice_date",
        "line_id",
        f"if({IS_PURCHASE}, 1, -1) AS step",
    )
    # Few purchases share their match keys with a cancellation, and only those need to be sorted.
    cancelled_keys = stage(
        lines.filter("step < 0")
        .selectExpr(*match_keys, "true AS has_cancellation")
        .distinct()
    )
    candidates = lookup_join(lines, cancelled_keys, match_keys).filter(
        "step < 0 OR has_cancellation"
    )
    running_balances = with_running_totals(
        candidates, match_keys, ["invoice_date", "line_id"], ["step"]
    )
    previous_line = F.lag(F.struct("line_id", "invoice_date"))
    slice_window = Window.partitionBy(*match_keys, "depth", SLICE_COLUMN).orderBy(
        "row_pos"
    )
    # Isolate lines already matched within their slice in single-row window partitions.
    cross_slice_window = Window.partitionBy(
        *match_keys, "depth", F.expr("if(partner IS NOT NULL, line_id, null)")
    ).orderBy("row_pos")
    return (
        running_balances.withColumn(
            "depth", F.expr("running_step + if(step < 0, 1, 0)")
        )
        .withColumns(
            {
                "previous": previous_line.over(slice_window),
                "is_last": F.lead("step").over(slice_window).isNull(),
            }
        )
        .filter("step < 0 OR is_last")
        .withColumn("partner", F.expr("if(step < 0, previous, null)"))
        .withColumn(
            "partner", F.coalesce("partner", previous_line.over(cross_slice_window))
        )
        .filter("step < 0")
        .selectExpr(
            "line_id",
            "item_code",
            "partner.line_id AS purchase_line_id",
            "datediff(invoice_date, partner.invoice_date) AS days_between",
        )
    )


def net_invoice_cost(invoices: DataFrame) -> DataFrame:
    """Compute each item's weighted average price, excluding cancelled purchases and incidental charges.

    The ``is_incidental`` flag takes precedence. Without it, a line is incidental if its price is below half the
    item's spend-weighted median price. Charges are small, so they do not determine that median even when they
    make up most of the lines.
    """
    is_incidental = (
        F.col("is_incidental")
        if "is_incidental" in invoices.columns
        else F.lit(None).cast("boolean")
    )
    cancelled_line_ids = cancellation_pairs(invoices).selectExpr(
        "purchase_line_id AS line_id"
    )
    prices = checkpoint(
        invoices.withColumn("is_incidental", is_incidental)
        .filter(
            f"item_code IS NOT NULL AND {IS_PURCHASE} AND is_incidental IS NOT TRUE"
        )
        .join(cancelled_line_ids, "line_id", "left_anti")
        .groupBy("item_code", "unit_price", "is_incidental")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("qty").alias("qty"),
            F.expr("sum(qty * unit_price) AS amount"),
        )
    )
    weighted_medians = stage(
        with_running_totals(
            prices, ["item_code"], [F.desc("unit_price"), "is_incidental"], ["amount"]
        )
        .filter(F.col("running_amount") >= difference("total_amount", "running_amount"))
        .groupBy("item_code")
        .agg(F.max("unit_price").alias("yardstick"))
    )
    return (
        lookup_join(prices, weighted_medians, ["item_code"])
        .filter("is_incidental IS FALSE OR unit_price * 2 >= yardstick")
        .groupBy("item_code")
        .agg(
            *exact_sums(line_count="bigint", qty=QUANTITY_SUM_TYPE, amount=MARGIN_TYPE)
        )
        .withColumn("unit_cost", compute_unit_price("amount", "qty"))
    )


def margin_at_purchase_price(deliveries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute margin per month and item, using the latest purchase price as of each line's delivery date.

    Both inputs are pre-aggregated by day, so window partition size is bounded by the date range even for hot keys.
    """
    daily_sales = _group_sales_by_day(deliveries).agg(
        F.count("*").alias("line_count"),
        F.expr("sum(amount_idr) AS sales"),
        F.expr("sum(if(qty IS NOT NULL, amount_idr, null)) AS measured_sales"),
        F.expr("sum(if(amount_idr IS NOT NULL, qty, null)) AS measured_qty"),
    )
    daily_prices = _group_purchases_by_day(invoices).agg(
        F.max_by("unit_price", "line_id").alias("unit_price")
    )
    # Sort purchases first within a day so that their price applies to same-day sales.
    item_window = Window.partitionBy("item_code").orderBy(
        "day", F.asc_nulls_first("line_count")
    )
    as_of_window = item_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily_sales.unionByName(daily_prices, allowMissingColumns=True)
        .withColumn(
            "unit_cost", F.last("unit_price", ignorenulls=True).over(as_of_window)
        )
        .filter("line_count IS NOT NULL")
        .withColumns(
            {
                "costed_lines": F.expr("if(unit_cost IS NOT NULL, line_count, null)"),
                "costed_sales": F.expr("if(unit_cost IS NOT NULL, sales, null)"),
                "margin": difference(
                    "measured_sales", price_times_sum("unit_cost", "measured_qty")
                ),
            }
        )
        .groupBy(month_of("day").alias("report_month"), "item_code")
        .agg(*exact_sums(line_count="bigint", costed_lines="bigint"), *margin_sums())
    )


def moving_average_cost(invoices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each item's month-end stock and moving-average cost for every month with stock movements.

    Within a day purchases come before issues, and stock is floored at zero. It therefore equals the running
    balance minus its running minimum (if negative), which window functions can compute. Each purchase day updates
    the cost to ``kept * cost + added``; these updates are composed within each month, then applied in month order.
    """
    daily_purchases = _group_purchases_by_day(invoices).agg(
        F.expr("sum(qty) AS bought"), F.expr("sum(qty * unit_price) AS paid")
    )
    daily_issues = _group_sales_by_day(deliveries.filter("qty IS NOT NULL")).agg(
        F.expr("sum(qty) AS issued")
    )
    running_window = Window.partitionBy("item_code").orderBy(
        "day", F.asc_nulls_last("bought")
    )
    movements = (
        daily_purchases.unionByName(daily_issues, allowMissingColumns=True)
        .withColumns(
            {
                "balance": F.expr("sum(coalesce(bought, -issued))").over(
                    running_window
                ),
                "purchase_no": F.count("bought").over(running_window),
            }
        )
        .withColumn(
            "stock",
            F.col("balance") - F.expr("min(least(balance, 0))").over(running_window),
        )
        # Goods returned before the first purchase have no cost, so exclude them to avoid diluting the average.
        .withColumn("valued_stock", F.expr("if(purchase_no = 1, bought, stock)"))
    )
    daily_step_sql = """if(bought IS NULL, null, struct(
        day,
        double(valued_stock - bought) / double(valued_stock) AS kept,
        double(paid) / double(valued_stock) AS added))"""
    monthly_step_sql = f"""aggregate(
        sort_array(collect_list({daily_step_sql})),
        struct(1D AS kept, 0D AS added),
        (month, step) -> struct(month.kept * step.kept AS kept, month.added * step.kept + step.added AS added))"""
    monthly_stock = movements.groupBy(
        "item_code", month_of("day").alias("report_month")
    ).agg(
        F.expr("max_by(stock, struct(day, bought IS NULL))")
        .cast(QUANTITY_SUM_TYPE)
        .alias("end_stock"),
        F.expr("max(purchase_no) > 0 AS has_cost"),
        F.expr(monthly_step_sql).alias("step"),
    )
    steps = F.collect_list("step").over(
        Window.partitionBy("item_code").orderBy("report_month")
    )
    return monthly_stock.withColumn("steps", steps).selectExpr(
        "item_code",
        "report_month",
        "end_stock",
        "if(has_cost, aggregate(steps, 0D, (cost, step) -> cost * step.kept + step.added), null) AS average_cost",
    )


def _group_sales_by_day(deliveries: DataFrame) -> GroupedData:
    lines = sales_lines(deliveries).filter("item_code IS NOT NULL")
    return lines.groupBy("item_code", F.expr("date(delivery_ts) AS day"))


def _group_purchases_by_day(invoices: DataFrame) -> GroupedData:
    purchases = invoices.filter(
        f"item_code IS NOT NULL AND invoice_date IS NOT NULL AND {IS_PURCHASE}"
    )
    return purchases.groupBy("item_code", F.col("invoice_date").alias("day"))
