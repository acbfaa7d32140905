"""Join delivery lines to a cost table and compute their margins.

*Priced rows* have one row per line and ``currency``, with ``sales``, ``unit_cost``, ``cost_source``,
``cost_amount``, ``costed_sales`` and ``margin``. An uncosted sale is included in ``sales`` but has a null margin.
Each currency is computed from its own amounts and costs; no exchange rate is ever applied.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions.cases import select_by_name
from marginmill.functions.months import month_of
from marginmill.functions.numbers import difference, exact_sums, price_times_sum, ratio
from marginmill.functions.text import UNCLASSIFIED
from marginmill.periods import ALL_TIME, Period
from marginmill.scale.joins import bulk_lookup
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    CURRENCIES,
    DELIVERY_MONTH,
    MARGIN_TYPE,
    currency_column_name,
)

# A line margin rate above this threshold suggests an incorrect cost.
OUTLIER_THRESHOLD = 0.5


def sales_lines(deliveries: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Filter deliveries to the period and add ``report_month``. Lines with a null date are always excluded."""
    if DELIVERY_MONTH in deliveries.columns:
        deliveries = deliveries.filter(
            period.from_month_start().contains(DELIVERY_MONTH)
        ).drop(DELIVERY_MONTH)
    return deliveries.filter(period.contains("delivery_ts")).withColumn(
        "report_month", month_of("delivery_ts")
    )


def posted_before(cutoff_date: date) -> Column:
    """Return a predicate for rows posted before ``cutoff_date``, to reproduce the input of an earlier run."""
    return F.col("posted_ts") < F.lit(cutoff_date).cast("timestamp_ntz")


def months_with_sales(deliveries: DataFrame, period: Period = ALL_TIME) -> list[date]:
    """Return the months in the period that have sales. Scans one column and collects one value per month."""
    months = sales_lines(deliveries, period).select("report_month").distinct()
    return sorted(month for (month,) in months.collect())


def with_report_labels(lines: DataFrame) -> DataFrame:
    """Replace null brands and the product type ``Others`` with ``ETC``."""
    label_exprs = {
        "brand": f"coalesce(brand, '{UNCLASSIFIED}')",
        "type3": f"if(type3 = 'Others', '{UNCLASSIFIED}', type3)",
    }
    return lines.withColumns(
        {
            name: F.expr(label_exprs[name])
            for name in lines.columns
            if name in label_exprs
        }
    )


def line_margins(
    deliveries: DataFrame,
    costs: DataFrame,
    period: Period = ALL_TIME,
    currencies: Sequence[str] = CURRENCIES,
    by_month: bool = False,
) -> DataFrame:
    """Price every line in the period in each currency and add its ``margin_rate``.

    ``costs`` is a current or a monthly cost table. Delivery columns other than the amounts pass through.
    Item codes must match exactly, so a padded code is uncosted. Set ``by_month`` when the output will be
    partitioned by month: each month is then clustered into only as many tasks as its size requires.
    """
    lines = with_report_labels(sales_lines(deliveries, period))
    return price_lines(lines, costs, "currency", _amount_columns(currencies), by_month)


def price_lines(
    lines: DataFrame,
    costs: DataFrame,
    variant_col: str,
    amount_cols: Mapping[str, str],
    by_month: bool = False,
) -> DataFrame:
    """Price each line once per value of the cost table's ``variant_col``, such as ``currency``.

    ``amount_cols`` maps each value to the column that holds the line's sales amount.
    """
    cost_amount = F.col("unit_cost") * F.col("qty")
    join = partial(
        bulk_lookup,
        varied=list(amount_cols.values()),
        cluster_by="report_month" if by_month else None,
    )
    return (
        _with_costs(lines, costs, variant_col, amount_cols, join)
        .withColumns(
            {
                "cost_amount": cost_amount.cast(MARGIN_TYPE),
                "margin": (F.col("sales") - cost_amount).cast(MARGIN_TYPE),
            }
        )
        .withColumn("margin_rate", ratio("margin", "sales"))
    )


def pooled_margins(
    deliveries: DataFrame,
    costs: DataFrame,
    dimensions: Sequence[str] = (),
    period: Period = ALL_TIME,
    currencies: Sequence[str] = CURRENCIES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return priced rows pre-aggregated by month, item code and ``dimensions``, with a ``line_count``.

    Totals match :func:`line_margins` exactly, because margin is linear in quantity and sales, and lines are
    grouped only with lines that have the same null measures. Aggregation happens before the shuffle, the join
    and the per-currency explode, so use this for any total whose dimensions depend on the item. ``also``
    lists additional aggregates to compute per group.
    """
    aggregated = aggregate_lines(
        with_report_labels(sales_lines(deliveries, period)),
        dimensions,
        currencies,
        also,
    )
    # Pre-aggregation removes item skew, so a plain join is sufficient.
    return (
        _with_costs(
            aggregated, costs, "currency", _amount_columns(currencies), join=_left_join
        )
        .withColumn("cost_amount", price_times_sum("unit_cost", "qty"))
        .withColumn("margin", difference("sales", "cost_amount"))
    )


def aggregate_lines(
    lines: DataFrame,
    dimensions: Sequence[str] = (),
    currencies: Sequence[str] = CURRENCIES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum sales lines, grouping by month, item code, ``dimensions`` and which measures are null."""
    measures = ["qty", *_amount_columns(currencies).values()]
    null_flags = {f"lacks_{name}": F.isnull(name) for name in measures}
    return (
        lines.withColumns(null_flags)
        .groupBy("report_month", "item_code", *dimensions, *null_flags)
        .agg(
            F.count("*").alias("line_count"),
            *(F.sum(name).alias(name) for name in measures),
            *also,
        )
        .drop(*null_flags)
    )


def line_weight(priced_rows: DataFrame) -> Column:
    """Return the number of delivery lines that each priced row represents."""
    return F.col("line_count") if "line_count" in priced_rows.columns else F.lit(1)


def margin_sums() -> list[Column]:
    """Return sum aggregates for ``sales``, ``costed_sales`` and ``margin``."""
    return exact_sums(
        sales=AMOUNT_SUM_TYPE, costed_sales=AMOUNT_SUM_TYPE, margin=MARGIN_TYPE
    )


def margin_rate() -> Column:
    """Return total margin divided by *costed* sales, so that uncosted sales do not dilute the rate."""
    return ratio("margin", "costed_sales").alias("margin_rate")


def coverage() -> Column:
    """Return the fraction of total sales that has a cost."""
    return ratio("costed_sales", "sales").alias("coverage")


def has_margin_rate() -> Column:
    """Return a predicate for lines with a margin and non-zero sales; cheaper than computing the rate."""
    return F.expr("margin IS NOT NULL AND sales != 0")


def margin_above(threshold: float = OUTLIER_THRESHOLD) -> Column:
    """Return a predicate for lines whose exact margin / sales exceeds the threshold; false if it is undefined."""
    threshold_sql = f"sales * {Decimal(str(threshold)):f}BD"
    return F.expr(
        f"coalesce((sales > 0 AND margin > {threshold_sql}) OR (sales < 0 AND margin < {threshold_sql}), false)"
    )


def _amount_columns(currencies: Sequence[str]) -> dict[str, str]:
    return {
        currency: currency_column_name("amount", currency) for currency in currencies
    }


def _left_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(table, keys, "left")


def _with_costs(
    rows: DataFrame,
    costs: DataFrame,
    variant_col: str,
    amount_cols: Mapping[str, str],
    join: Callable[..., DataFrame],
) -> DataFrame:
    """Join the pivoted costs, then explode to one row per variant, so that each line is shuffled only once."""
    keys = (
        ["report_month", "item_code"]
        if "report_month" in costs.columns
        else ["item_code"]
    )
    variants = list(amount_cols)
    cost_fields = ["unit_cost", "cost_source"]
    item_costs = (
        costs.filter(F.col(variant_col).isin(variants))
        .groupBy(*keys)
        .pivot(variant_col, variants)
        .agg(*(F.max(field).alias(field) for field in cost_fields))
    )
    wide_cols = {"sales": amount_cols} | {
        field: {name: f"{name}_{field}" for name in variants} for field in cost_fields
    }
    unpivoted_cols = {
        field: select_by_name(
            variant_col, {name: F.col(column) for name, column in columns.items()}
        )
        for field, columns in wide_cols.items()
    }
    return (
        join(rows, item_costs, keys)
        .withColumn(variant_col, F.explode(F.lit(variants)))
        .withColumns(unpivoted_cols)
        .drop(
            *(column for columns in wide_cols.values() for column in columns.values())
        )
        .withColumn("costed_sales", F.expr("if(unit_cost IS NOT NULL, sales, null)"))
    )
