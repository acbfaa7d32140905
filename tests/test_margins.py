"""Tests for line margins, summaries and monthly totals, using the hand-calculated example month and edge cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from marginmill import (
    CUSTOMER,
    Period,
    line_margins,
    margin_summaries,
    pooled_margins,
    resolve_costs,
    summarize,
)
from marginmill.operators import outliers, reconciliation, totals
from marginmill.operators.summaries import Summary
from marginmill.queries.inputs import Inputs
from marginmill.schemas import DELIVERIES, INVENTORY_LEDGER
from marginmill.storage.scratch import checkpoint
from tests.support.rows import make_records, table, values

JUNE = Period.month(2026, 6)


@pytest.fixture(scope="module")
def june_summaries(example):
    return checkpoint(margin_summaries(example.deliveries, example.costs, period=JUNE))


@pytest.fixture(scope="module")
def june_lines(example):
    return checkpoint(line_margins(example.deliveries, example.costs, JUNE))


def compute_monthly_totals(spark, example, *lines):
    deliveries = table(
        spark, DELIVERIES, make_records("item_code qty amount_idr amount_usd", *lines)
    )
    return checkpoint(totals.monthly_totals(pooled_margins(deliveries, example.costs)))


def test_sales_tie_out_detects_dropped_buyer(example, june_summaries):
    tie_out = reconciliation.sales_tie_out(
        example.deliveries.filter(JUNE.contains("delivery_ts")), june_summaries
    )
    mismatches = values(
        tie_out.filter("NOT ties_out"), "currency summary_name difference dropped_lines"
    )
    assert mismatches == [("IDR", "customer", 60, 1), ("USD", "customer", 6, 1)]


def test_fx_rates_are_derived_from_monthly_totals(june_lines):
    sheet = totals.fx_rate_sheet(totals.monthly_totals(june_lines))
    assert values(sheet, "entry_name entry_value") == [
        ("cost_rate", 8),
        ("coverage_pct", 96),
        ("sales_rate", 10),
    ]


def test_reports_are_named_by_month_and_currency(june_lines):
    headlines = totals.report_headlines(
        totals.monthly_totals(june_lines), date(2026, 7, 3)
    )
    assert values(headlines, "report_name title run_date_label") == [
        (
            "sales analysis report 2026-06",
            "SALES ANALYSIS for Jun 2026 (IDR)",
            "Jul-03, 2026",
        ),
        (
            "sales analysis report 2026-06 USD",
            "SALES ANALYSIS for Jun 2026 (USD)",
            "Jul-03, 2026",
        ),
    ]


def test_margin_of_exactly_50_percent_is_not_an_outlier(june_lines):
    assert values(outliers.outlier_lines(june_lines), "currency item_code") == [
        ("IDR", "C")
    ]


def test_zero_cost_baseline_overstates_margin(june_lines):
    [month] = reconciliation.baseline_reconciliation(
        june_lines.filter("currency = 'IDR'")
    ).collect()
    assert (month.margin, month.baseline_margin) == (380, 880)
    assert (month.gap_uncosted, month.gap_override, month.gap_fallback) == (40, 70, 390)


def test_buyer_named_total_is_not_treated_as_total_row(spark, example):
    rows = make_records(
        "buyer item_code qty amount_idr", ("TOTAL", "A", 1, 70), ("other", "A", 1, 90)
    )
    summary = margin_summaries(
        table(spark, DELIVERIES, rows), example.costs, [CUSTOMER], currencies=["IDR"]
    )
    ranked = values(summary, "row_pos is_total label1 margin")
    assert ranked == [
        (1, True, "TOTAL", 40),
        (2, False, "other", 30),
        (3, False, "TOTAL", 10),
    ]


def test_priced_line_with_null_qty_counts_toward_table_but_not_headline_coverage(
    spark, example
):
    coverage = totals.monthly_coverage(
        compute_monthly_totals(spark, example, ("A", None, 25, 1), ("A", 1, 75, 1))
    )
    assert (
        values(coverage, "coverage show_coverage headline_coverage coverage_warning")
        == [(1, False, 0.75, True)] * 2
    )


@pytest.mark.parametrize(
    ("costed", "uncosted", "is_shown"),
    [(9999, 1, False), (9998, 2, True), (5, -5, False)],
)
def test_coverage_is_shown_only_below_threshold(
    spark, example, costed, uncosted, is_shown
):
    coverage = totals.monthly_coverage(
        compute_monthly_totals(
            spark, example, ("A", 1, costed, 1), ("H", 1, uncosted, 0)
        )
    )
    assert values(coverage, "currency show_coverage") == [
        ("IDR", is_shown),
        ("USD", False),
    ]


def test_fx_rates_are_null_for_month_without_usd_amounts(spark, example):
    rates = totals.implied_fx_rates(
        compute_monthly_totals(spark, example, ("H", 1, 100, None))
    )
    assert values(rates, "sales_idr sales_rate cost_rate") == [(100, None, None)]


def test_fx_margin_gap_is_zero_when_sales_and_cost_rates_match(spark, example):
    [month] = totals.fx_margin_gap(
        compute_monthly_totals(spark, example, ("A", 1, 80, 10), ("B", 2, 160, 20))
    ).collect()
    assert (month.margin_gap, month.rate_drift) == approx((0, 0))


def test_supports_custom_currencies_columns_and_summaries(spark):
    ledger = table(
        spark,
        INVENTORY_LEDGER,
        [{"currency": "EUR", "item_code": "A", "unit_cost": "1.25"}],
    )
    deliveries = table(
        spark, DELIVERIES, [{"item_code": "A", "qty": 2, "amount_usd": 4}]
    ).selectExpr("*", "amount_usd AS amount_eur", "'north' AS region")
    by_region = Summary(
        "region", labels=("region",), columns=("region",), headers=("Region",)
    )
    summary = margin_summaries(
        deliveries, resolve_costs(ledger), [by_region], currencies=["EUR"]
    )
    assert values(summary, "label1 margin") == [
        ("TOTAL", Decimal("1.5")),
        ("north", Decimal("1.5")),
    ]


def test_preaggregation_and_partitioning_do_not_change_results(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    expected = summarize(line_margins(inputs.deliveries.repartition(7), inputs.costs))
    assert values(margin_summaries(inputs.deliveries, inputs.costs)) == values(expected)
