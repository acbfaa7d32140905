"""Monthly aggregates: coverage, implied exchange rates and report headlines.

All are derived from :func:`monthly_totals`, which has one row per month and currency regardless of
input size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.months import month_label
from marginmill.functions.numbers import exact_sum, ratio
from marginmill.operators.lines import line_weight, margin_rate, margin_sums
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    BASE_CURRENCY,
    FOREIGN_CURRENCY,
    MARGIN_TYPE,
    currency_column_name,
)

# At or above this threshold a month counts as fully costed, and reports omit the coverage column and warning.
FULL_COVERAGE = 0.9999

# Report name, title and date formats.
REPORT_NAME = "sales analysis report %s"
REPORT_TITLE = "SALES ANALYSIS for %s (%s)"
TITLE_MONTH_FORMAT = "MMM yyyy"
RUN_DATE_FORMAT = "MMM-dd, yyyy"


def month_coverage(covered_sales: str = "costed_sales") -> Column:
    """Return the covered share of a month's sales. A month with zero net sales counts as fully covered."""
    return F.coalesce(ratio(covered_sales, "sales"), F.lit(1.0))


def monthly_totals(priced: DataFrame) -> DataFrame:
    """Compute line counts, sums, margin rate and coverage per month and currency.

    ``valued_sales`` is stricter than ``costed_sales``: it also requires a quantity, so the cost amount is non-null.
    """
    line_count = line_weight(priced)
    return (
        priced.groupBy("report_month", "currency")
        .agg(
            exact_sum(line_count, "bigint").alias("line_count"),
            exact_sum(
                F.when(F.col("unit_cost").isNotNull(), line_count), "bigint"
            ).alias("costed_lines"),
            *margin_sums(),
            exact_sum("cost_amount", MARGIN_TYPE).alias("cost"),
            exact_sum(
                F.expr("if(cost_amount IS NOT NULL, sales, null)"), AMOUNT_SUM_TYPE
            ).alias("valued_sales"),
        )
        .select("*", margin_rate(), month_coverage().alias("coverage"))
    )


def monthly_coverage(totals: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Flag whether each report should show the coverage column and the coverage warning.

    The column depends on coverage in the report's currency; the warning always uses the base currency.
    """
    base_coverage = F.when(F.col("currency") == base, month_coverage("valued_sales"))
    headline_coverage = F.max(base_coverage).over(Window.partitionBy("report_month"))
    return totals.withColumn("headline_coverage", headline_coverage).selectExpr(
        "report_month",
        "currency",
        "sales",
        "costed_sales",
        "coverage",
        f"coverage < {FULL_COVERAGE}D AS show_coverage",
        "headline_coverage",
        f"headline_coverage < {FULL_COVERAGE}D AS coverage_warning",
    )


def implied_fx_rates(
    totals: DataFrame, base: str = BASE_CURRENCY, foreign: str = FOREIGN_CURRENCY
) -> DataFrame:
    """Derive the exchange rates at which sales and costs were booked from each month's totals."""
    columns = [
        currency_column_name(measure, currency)
        for measure in ("sales", "cost")
        for currency in (base, foreign)
    ]
    return _currency_pair(totals, base, foreign).select(
        "report_month", *columns, "sales_rate", "cost_rate"
    )


def fx_rate_sheet(
    totals: DataFrame, base: str = BASE_CURRENCY, foreign: str = FOREIGN_CURRENCY
) -> DataFrame:
    """Build each month's report header rows: rounded sales and cost FX rates, plus coverage if incomplete."""
    with_coverage = totals.withColumn("headline", month_coverage("valued_sales"))
    headline = currency_column_name("headline", base)
    stack_expr = f"""stack(3,
        1L, 'sales_rate', bround(sales_rate), true,
        2L, 'cost_rate', bround(cost_rate), true,
        3L, 'coverage_pct', bround({headline} * 100, 1), {headline} < {FULL_COVERAGE}D
    ) AS (row_pos, entry_name, entry_value, is_shown)"""
    return (
        _currency_pair(with_coverage, base, foreign, "headline")
        .selectExpr("report_month", stack_expr)
        .filter("is_shown")
        .selectExpr(
            "report_month",
            "row_pos",
            "entry_name",
            "cast(entry_value AS decimal(38,1))",
        )
    )


def fx_margin_gap(
    totals: DataFrame, base: str = BASE_CURRENCY, foreign: str = FOREIGN_CURRENCY
) -> DataFrame:
    """Compute the margin rate gap between two currencies and the exchange rate drift that explains it.

    Sales are converted at delivery time and costs at purchase time. A difference in coverage indicates that
    the set of costed lines also differs between the currencies.
    """
    margin_rates = [
        F.col(currency_column_name("margin_rate", currency))
        for currency in (base, foreign)
    ]
    return _currency_pair(totals, base, foreign, "margin_rate", "coverage").select(
        "report_month",
        *margin_rates,
        (margin_rates[0] - margin_rates[1]).alias("margin_gap"),
        "sales_rate",
        "cost_rate",
        (ratio("sales_rate", "cost_rate") - 1).alias("rate_drift"),
        *(currency_column_name("coverage", currency) for currency in (base, foreign)),
    )


def report_headlines(
    totals: DataFrame, run_date: date, base: str = BASE_CURRENCY
) -> DataFrame:
    """Build an index of reports with name, title, period, headline sales and margin rate."""
    name_prefix = F.format_string(REPORT_NAME, month_label("report_month"))
    return totals.select(
        "report_month",
        "currency",
        F.last_day("report_month").alias("period_end"),
        F.concat_ws(" ", name_prefix, F.nullif("currency", F.lit(base))).alias(
            "report_name"
        ),
        F.format_string(
            REPORT_TITLE, F.date_format("report_month", TITLE_MONTH_FORMAT), "currency"
        ).alias("title"),
        F.date_format(F.lit(run_date), RUN_DATE_FORMAT).alias("run_date_label"),
        "line_count",
        "sales",
        "margin_rate",
    )


def _currency_pair(
    totals: DataFrame, base: str, foreign: str, *measures: str
) -> DataFrame:
    """Pivot sales, cost and ``measures`` by currency to one row per month, and add the implied FX rates."""
    pivot_columns = [
        F.expr(
            f"max(if(currency = '{currency}', {measure}, null)) AS {currency_column_name(measure, currency)}"
        )
        for measure in ("sales", "cost", *measures)
        for currency in (base, foreign)
    ]
    fx_rates = {
        f"{measure}_rate": ratio(
            currency_column_name(measure, base), currency_column_name(measure, foreign)
        )
        for measure in ("sales", "cost")
    }
    return totals.groupBy("report_month").agg(*pivot_columns).withColumns(fx_rates)
