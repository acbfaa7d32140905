"""Reconcile reported figures against the source data and alternative costing methods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.cases import any_null
from marginmill.functions.months import month_label
from marginmill.functions.numbers import (
    difference,
    exact_sum,
    exact_sums,
    price_times_sum,
    ratio,
)
from marginmill.operators.costs import FALLBACK_TIERS, NO_COST, OVERRIDE, UNIT
from marginmill.operators.invoices import invoice_costs
from marginmill.operators.lines import (
    OUTLIER_THRESHOLD,
    coverage,
    line_weight,
    margin_above,
    margin_rate,
    margin_sums,
    pooled_margins,
    price_lines,
    sales_lines,
    with_report_labels,
)
from marginmill.operators.summaries import SUMMARIES
from marginmill.scale.ordering import with_running_totals
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    BASE_CURRENCY,
    CURRENCIES,
    MARGIN_TYPE,
    currency_column_name,
)


def sales_tie_out(
    deliveries: DataFrame, summaries: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Reconcile each monthly summary's total sales to the deliveries and count lines dropped for null labels."""
    dropped_counts = [
        F.struct(
            F.lit(summary.name).alias("summary_name"),
            F.count_if(any_null(summary.labels)).alias("dropped_lines"),
        )
        for summary in SUMMARIES
    ]
    amounts = [
        F.struct(
            F.lit(currency).alias("currency"),
            exact_sum(currency_column_name("amount", currency), AMOUNT_SUM_TYPE).alias(
                "source_sales"
            ),
        )
        for currency in currencies
    ]
    source_totals = (
        with_report_labels(sales_lines(deliveries))
        .groupBy("report_month")
        .agg(
            F.array(*amounts).alias("amounts"),
            F.array(*dropped_counts).alias("dropped"),
        )
        .select("report_month", "dropped", F.inline("amounts"))
        .select("report_month", "currency", "source_sales", F.inline("dropped"))
    )
    join_keys = ["report_month", "currency", "summary_name"]
    return source_totals.join(
        summaries.filter("is_total").select(*join_keys, "sales"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "source_sales",
        "coalesce(sales, 0) AS reported_sales",
        f"cast(source_sales - reported_sales AS {AMOUNT_SUM_TYPE}) AS difference",
        "dropped_lines",
        "difference = 0 AS ties_out",
    )


def margin_by_cost_tier(priced: DataFrame) -> DataFrame:
    """Aggregate monthly sales and margin by cost source."""
    month_sales = F.sum("sales").over(Window.partitionBy("report_month", "currency"))
    return (
        priced.fillna({"cost_source": NO_COST})
        .groupBy("report_month", "currency", "cost_source")
        .agg(
            exact_sum(line_weight(priced), "bigint").alias("line_count"),
            F.count_distinct("item_code").alias("item_count"),
            *exact_sums(sales=AMOUNT_SUM_TYPE, margin=MARGIN_TYPE),
        )
        .withColumn("sales_share", ratio("sales", month_sales))
    )


def baseline_reconciliation(priced: DataFrame) -> DataFrame:
    """Compare one currency's monthly margin with a baseline that treats a missing unit cost as zero.

    The gap is broken down by how the report handled the missing cost: uncosted, override or fallback tier.
    """

    def sum_gap_where(condition: Column) -> Column:
        return exact_sum(F.when(condition, F.col("gap")), MARGIN_TYPE)

    cost_source = F.col("cost_source")
    return (
        _with_baseline(priced)
        .groupBy("report_month")
        .agg(
            *exact_sums(
                sales=AMOUNT_SUM_TYPE, margin=MARGIN_TYPE, baseline_margin=MARGIN_TYPE
            ),
            ratio(exact_sum("margin", MARGIN_TYPE), F.sum("costed_sales")).alias(
                "margin_rate"
            ),
            ratio(exact_sum("baseline_margin", MARGIN_TYPE), F.sum("sales")).alias(
                "baseline_rate"
            ),
            sum_gap_where(cost_source.isNull()).alias("gap_uncosted"),
            sum_gap_where(cost_source == OVERRIDE).alias("gap_override"),
            sum_gap_where(cost_source.isin(*FALLBACK_TIERS)).alias("gap_fallback"),
        )
    )


def baseline_gap_by_item(priced: DataFrame) -> DataFrame:
    """Break down the :func:`baseline_reconciliation` gap by item, ranked by descending absolute gap per month."""
    items = (
        _with_baseline(priced)
        .groupBy("report_month", "item_code")
        .agg(
            *exact_sums(
                sales=AMOUNT_SUM_TYPE,
                margin=MARGIN_TYPE,
                baseline_margin=MARGIN_TYPE,
                gap=MARGIN_TYPE,
            )
        )
        .filter("gap != 0")
    )
    ranked = with_running_totals(
        items,
        ["report_month"],
        [F.abs("gap").desc(), "item_code"],
        ["gap"],
        few_scopes=True,
    )
    return ranked.withColumn("gap_share", ratio("gap", "total_gap")).select(
        "report_month",
        "row_pos",
        "item_code",
        "sales",
        "margin",
        "baseline_margin",
        "gap",
        "gap_share",
    )


def compare_cost_sources(
    deliveries: DataFrame,
    sources: Mapping[str, DataFrame],
    currency: str = BASE_CURRENCY,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Compute margin, coverage and outlier counts for each named table of ``item_code`` and ``unit_cost``.

    The deliveries are scanned and joined once, regardless of the number of sources.
    """
    costs = reduce(
        DataFrame.unionByName,
        (
            table.select(
                "item_code",
                "unit_cost",
                F.lit(name).alias("cost_basis"),
                F.lit(name).alias("cost_source"),
            )
            for name, table in sources.items()
        ),
    )
    amount_columns = dict.fromkeys(sources, currency_column_name("amount", currency))
    return (
        price_lines(sales_lines(deliveries), costs, "cost_basis", amount_columns)
        .groupBy("cost_basis", "report_month")
        .agg(*margin_sums(), F.count_if(margin_above(threshold)).alias("outlier_lines"))
        .groupingSets(
            [["cost_basis", "report_month"], ["cost_basis"]],
            "cost_basis",
            "report_month",
        )
        .agg(*margin_sums(), *exact_sums(outlier_lines="bigint"))
        .select(
            "cost_basis",
            month_label("report_month").alias("month_label"),
            "sales",
            "costed_sales",
            "margin",
            margin_rate(),
            coverage(),
            "outlier_lines",
        )
    )


def ledger_vs_invoice_cost(costs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare each item's reported cost with its latest and weighted invoice costs, in the invoice currency."""
    reported = costs.filter(F.col("currency") == BASE_CURRENCY).withColumnRenamed(
        "unit_cost", "reported_cost"
    )
    invoiced = invoice_costs(invoices).withColumnRenamed("latest_price", "latest_cost")
    return reported.join(invoiced, "item_code", "full").select(
        "item_code",
        "reported_cost",
        "cost_source",
        "latest_cost",
        "weighted_cost",
        ratio("latest_cost", "reported_cost").alias("latest_ratio"),
        ratio("weighted_cost", "reported_cost").alias("weighted_ratio"),
    )


def cost_currency_gaps(deliveries: DataFrame, costs: DataFrame) -> DataFrame:
    """Compare each item's IDR and USD costs. Items costed in only one currency distort the implied cost FX rate."""
    item_sales = (
        sales_lines(deliveries)
        .groupBy("item_code")
        .agg(F.count("*").alias("line_count"), F.sum("amount_idr").alias("sales_idr"))
    )
    return (
        costs.filter("currency IN ('IDR', 'USD')")
        .groupBy("item_code")
        .agg(
            F.expr("max(if(currency = 'IDR', unit_cost, null)) AS cost_idr"),
            F.expr("max(if(currency = 'USD', unit_cost, null)) AS cost_usd"),
        )
        .withColumns(
            {
                "status": F.expr(
                    "if(cost_usd IS NULL, 'idr_only', if(cost_idr IS NULL, 'usd_only', 'both'))"
                ),
                "item_rate": ratio("cost_idr", "cost_usd"),
            }
        )
        .join(item_sales, "item_code", "left")
        .fillna({"line_count": 0, "sales_idr": 0})
    )


def current_ledger_distortion(
    deliveries: DataFrame, costs: DataFrame, monthly_costs: DataFrame
) -> DataFrame:
    """Compare each month's margin at current costs with its margin at that month's ledger snapshot costs."""
    join_keys = ["report_month", "currency", "item_code"]
    snapshot_costs = monthly_costs.selectExpr(*join_keys, "unit_cost AS own_cost")
    has_current = F.col("unit_cost").isNotNull()
    has_snapshot = F.col("own_cost").isNotNull()
    has_both = has_current & has_snapshot

    def sum_where(condition: Column, value: Column, data_type: str) -> Column:
        return exact_sum(F.when(condition, value), data_type)

    line_count = F.col("line_count")
    snapshot_margin = difference("sales", price_times_sum("own_cost", "qty"))
    return (
        pooled_margins(deliveries, costs)
        .join(snapshot_costs, join_keys, "left")
        .groupBy("report_month", "currency")
        .agg(
            sum_where(has_both, line_count, "bigint").alias("both_lines"),
            sum_where(has_current & ~has_snapshot, line_count, "bigint").alias(
                "current_only_lines"
            ),
            sum_where(has_snapshot & ~has_current, line_count, "bigint").alias(
                "snapshot_only_lines"
            ),
            sum_where(has_both, F.col("sales"), AMOUNT_SUM_TYPE).alias(
                "compared_sales"
            ),
            sum_where(has_both, F.col("margin"), MARGIN_TYPE).alias("current_margin"),
            sum_where(has_both, snapshot_margin, MARGIN_TYPE).alias("snapshot_margin"),
        )
        .withColumn("distortion", difference("current_margin", "snapshot_margin"))
        .withColumn("distortion_rate", ratio("distortion", "compared_sales"))
    )


def _with_baseline(priced: DataFrame) -> DataFrame:
    zero_cost_margin = f"cast(if(qty IS NOT NULL, sales, null) AS {MARGIN_TYPE})"
    baseline = F.expr(f"if(cost_source = '{UNIT}', margin, {zero_cost_margin})")
    gap = difference(
        F.expr("coalesce(baseline_margin, 0)"), F.expr("coalesce(margin, 0)")
    )
    return priced.withColumn("baseline_margin", baseline).withColumn("gap", gap)
