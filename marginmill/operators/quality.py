"""Data quality checks that validate deliveries, ledgers and overrides against the reports' assumptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.cases import any_null, first_matching_label
from marginmill.functions.numbers import exact_sum, exact_sums, ratio
from marginmill.functions.text import trim_whitespace
from marginmill.operators.costs import (
    cost_waterfall,
    file_order_columns,
    file_position_expr,
    override_prices,
    parse_ledger_cells,
    resolve_costs,
    valid_override_prices,
    with_trimmed_codes,
)
from marginmill.operators.lines import sales_lines
from marginmill.scale.joins import lookup_join
from marginmill.schemas import AMOUNT_SUM_TYPE, CURRENCIES, QUANTITY_SUM_TYPE
from marginmill.storage.scratch import stage

LINE_KEY = ("delivery_no", "line_no")

# Maps each rule name to the columns that must not be null.
_NOT_NULL_RULES = {
    "no_date": ["delivery_ts"],
    "no_buyer": ["buyer"],
    "no_brand": ["brand"],
    "no_item_code": ["item_code"],
    "no_description": ["description"],
    "no_qty": ["qty"],
    "no_amount_idr": ["amount_idr"],
    "no_amount_usd": ["amount_usd"],
    "no_type": ["type2", "type3"],
}


def delivery_rules() -> dict[str, Column]:
    """Return the failure condition of each delivery validation rule, keyed by rule name."""
    rules = {rule: any_null(columns) for rule, columns in _NOT_NULL_RULES.items()}
    return {**rules, "padded_code": trim_whitespace("item_code") != F.col("item_code")}


def with_failed_rules(deliveries: DataFrame) -> DataFrame:
    """Add ``failed_rules``, the names of the rules that each line fails."""
    failed_rules = F.array(
        *(F.when(condition, rule) for rule, condition in delivery_rules().items())
    )
    return deliveries.withColumn("failed_rules", F.array_compact(failed_rules))


def rule_failures(checked_lines: DataFrame) -> DataFrame:
    """Summarize failed line counts and sales per rule from the output of :func:`with_failed_rules`."""
    rule_set_totals = checked_lines.groupBy("failed_rules").agg(
        F.count("*").alias("line_count"), F.sum("amount_idr").alias("amount_idr")
    )

    def aggregate_failures(rule: str) -> Column:
        has_failed = f"array_contains(failed_rules, '{rule}')"
        return F.struct(
            F.lit(rule).alias("rule_name"),
            exact_sum(F.expr(f"if({has_failed}, line_count, null)"), "bigint").alias(
                "failed_rows"
            ),
            exact_sum(
                F.expr(f"if({has_failed}, amount_idr, null)"), AMOUNT_SUM_TYPE
            ).alias("failed_idr"),
        )

    return (
        rule_set_totals.agg(
            F.array(*map(aggregate_failures, delivery_rules())).alias("rules"),
            F.sum("line_count").alias("lines"),
        )
        .select(F.inline("rules"), "lines")
        .withColumn("failed_share", ratio("failed_rows", "lines"))
        .drop("lines")
    )


def duplicate_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Find duplicate delivery lines and the sales overcounted relative to each line's latest version.

    Keys are counted first, so only rows with a duplicate key are hashed (SHA-256) to distinguish versions.
    Rows with a null delivery or line number are never treated as duplicates.
    """
    duplicate_keys = stage(
        deliveries.dropna(subset=LINE_KEY)
        .groupBy(*LINE_KEY)
        .count()
        .filter("count > 1")
    )
    if "remarks" in deliveries.columns:
        deliveries = deliveries.withColumn("remarks", F.sha2("remarks", 256))
    duplicates = lookup_join(
        deliveries, duplicate_keys.selectExpr(*LINE_KEY, "true AS _repeats"), LINE_KEY
    ).filter("_repeats")
    row_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*map(_cast_to_string, deliveries.columns))), 256)
    )
    versions = duplicates.groupBy(
        *LINE_KEY, "posted_ts", "amount_idr", row_hash.alias("version")
    ).agg(F.count("*").alias("row_count"), F.sum("amount_idr").alias("counted_idr"))
    return (
        versions.groupBy(*LINE_KEY)
        .agg(
            *exact_sums(row_count="bigint", counted_idr=AMOUNT_SUM_TYPE),
            F.count("*").alias("version_count"),
            F.min("posted_ts").alias("first_posted_ts"),
            F.expr("max(struct(posted_ts, amount_idr)) AS latest"),
        )
        .selectExpr(
            *LINE_KEY,
            "row_count",
            "version_count",
            "first_posted_ts",
            "latest.posted_ts AS last_posted_ts",
            "counted_idr",
            f"cast(counted_idr - coalesce(latest.amount_idr, 0) AS {AMOUNT_SUM_TYPE}) AS excess_idr",
        )
    )


def item_label_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find descriptions shared by multiple item codes, and item codes with multiple descriptions."""
    sums = exact_sums(line_count="bigint", sales_idr=AMOUNT_SUM_TYPE)
    pair_totals = (
        with_trimmed_codes(deliveries.dropna(subset=["item_code", "description"]))
        .groupBy("item_code", "description")
        .agg(F.count("*").alias("line_count"), F.sum("amount_idr").alias("sales_idr"))
    )
    stack_sql = """stack(2,
        'shared_description', description, item_code,
        'split_code', item_code, description
    ) AS (conflict_kind, label_text, variant)"""
    return (
        pair_totals.selectExpr(stack_sql, "line_count", "sales_idr")
        .groupBy("conflict_kind", "label_text")
        .agg(
            *sums,
            F.count("*").alias("variant_count"),
            F.expr("min(struct(-line_count AS fewer_lines, variant)) AS main"),
        )
        .filter("variant_count > 1")
        .selectExpr(
            "conflict_kind",
            "label_text",
            "variant_count",
            "main.variant AS main_variant",
            "line_count",
            "line_count + main.fewer_lines AS other_lines",
            "sales_idr",
        )
    )


def line_fx_outliers(
    deliveries: DataFrame, allowed_deviation: float = 0.1
) -> DataFrame:
    """Find lines whose implied exchange rate deviates from the monthly rate by more than the allowed fraction."""
    lines = sales_lines(deliveries)
    monthly_rates = lines.groupBy("report_month").agg(
        ratio(F.sum("amount_idr"), F.sum("amount_usd")).alias("sales_rate")
    )
    # Safe to broadcast: there is only one row per calendar month.
    lines_with_rates = lines.join(
        F.broadcast(monthly_rates), "report_month"
    ).withColumn("line_rate", ratio("amount_idr", "amount_usd"))
    return lines_with_rates.filter(
        ~ratio("line_rate", "sales_rate").between(
            1 - allowed_deviation, 1 + allowed_deviation
        )
    ).select(
        *LINE_KEY, "delivery_ts", "amount_idr", "amount_usd", "line_rate", "sales_rate"
    )


def ledger_duplicate_codes(ledger: DataFrame) -> DataFrame:
    """Find duplicate item codes in the ledger after trimming whitespace, and flag conflicting costs."""
    return (
        cost_waterfall(ledger)
        .filter("item_code IS NOT NULL")
        .select(
            "currency",
            "source_row",
            trim_whitespace("item_code").alias("item_code"),
            F.col("item_code").alias("spelling"),
            F.expr("if(unit_cost > 0, unit_cost, null) AS cost"),
        )
        .groupBy("currency", "item_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("spelling").alias("spelling_count"),
            F.count("cost").alias("costed_rows"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
            F.expr("max_by(cost, if(cost IS NOT NULL, source_row, null)) AS last_cost"),
        )
        .filter("row_count > 1")
        .withColumn("conflicting", F.expr("coalesce(min_cost < max_cost, false)"))
    )


def ledger_rollforward_breaks(snapshots: DataFrame) -> DataFrame:
    """Find items whose opening balance in a snapshot differs from the previous month's closing balance."""
    balance_cols = ["begin_qty", "begin_amount", "end_qty", "end_amount"]
    first_rows = (
        snapshots.filter("item_code IS NOT NULL")
        .groupBy("snapshot_month", "currency", "item_code")
        .agg(F.min_by(F.struct(*balance_cols), "source_row").alias("cells"))
        .select("snapshot_month", "currency", "item_code", "cells.*")
    )
    item_window = Window.partitionBy("currency", "item_code").orderBy("snapshot_month")
    return (
        parse_ledger_cells(first_rows)
        .withColumn(
            "previous",
            F.lag(F.struct("snapshot_month", "end_qty", "end_amount")).over(
                item_window
            ),
        )
        .filter("add_months(previous.snapshot_month, 1) = snapshot_month")
        .selectExpr(
            "snapshot_month",
            "currency",
            "item_code",
            "previous.end_qty AS previous_end_qty",
            "begin_qty",
            f"cast(begin_qty - previous.end_qty AS {QUANTITY_SUM_TYPE}) AS qty_break",
            "previous.end_amount AS previous_end_amount",
            "begin_amount",
            f"cast(begin_amount - previous.end_amount AS {AMOUNT_SUM_TYPE}) AS amount_break",
        )
        .filter("qty_break != 0 OR amount_break != 0")
    )


def override_audit(
    ledger: DataFrame, overrides: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Report each override's status per currency (applied, or why not) and flag conflicting prices."""
    prices = override_prices(overrides, currencies).withColumn(
        "position", F.expr(file_position_expr(overrides))
    )
    ledger_costs = with_trimmed_codes(resolve_costs(ledger)).select(
        "currency", "item_code", "unit_cost"
    )
    item_summary = (
        valid_override_prices(prices)
        .unionByName(ledger_costs, allowMissingColumns=True)
        .groupBy("currency", "item_code")
        .agg(
            F.expr("count(unit_cost) > 0 AS ledger_has_cost"),
            F.expr("max(position) AS last_position"),
            F.expr("min(price) < max(price) AS prices_differ"),
        )
    )
    status = first_matching_label(
        {
            "no_code": F.expr("item_code IS NULL"),
            "no_price": F.expr("price IS NULL"),
            "ledger_has_cost": F.col("ledger_has_cost"),
            "superseded": F.expr("position < last_position"),
        },
        otherwise="applied",
    )
    return lookup_join(prices, item_summary, ["currency", "item_code"]).select(
        *file_order_columns(overrides),
        "currency",
        "item_code",
        "price",
        status.alias("status"),
        F.expr("price IS NOT NULL AND coalesce(prices_differ, false) AS conflicting"),
    )


def _cast_to_string(column: str) -> Column:
    """Cast a column to string to preserve full precision, since JSON would truncate timestamps to milliseconds."""
    return F.expr(f"string(`{column}`)")
