"""Ranked margin summaries by customer, product, item and brand, each with a leading total row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.cases import any_null, select_by_name
from marginmill.functions.numbers import ratio
from marginmill.functions.text import ALL_TYPES, TOTAL
from marginmill.operators.lines import (
    coverage,
    line_margins,
    margin_rate,
    margin_sums,
    pooled_margins,
)
from marginmill.periods import ALL_TIME, Period
from marginmill.scale.ordering import with_running_totals
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    CURRENCIES,
    MARGIN_TYPE,
    QUANTITY_TYPE,
    QUANTITY_SUM_TYPE,
)


@dataclass(frozen=True)
class Summary:
    """Grouping, ranking and column naming configuration for one summary.

    ``labels`` are the one or two grouping columns; ``columns`` and ``headers`` are their names in the
    summary table and the printed report. ``is_short`` marks low-cardinality labels drawn from a fixed list.
    """

    name: str
    labels: tuple[str, ...]
    columns: tuple[str, ...]
    headers: tuple[str, ...]
    ranked_by: str = "margin"
    has_qty: bool = False
    is_short: bool = False


CUSTOMER = Summary("customer", ("buyer",), ("buyer",), ("Buyer",))
PRODUCT = Summary(
    "product",
    ("type3", "type2"),
    ("product", "product_type"),
    ("Product", "Type"),
    has_qty=True,
    is_short=True,
)
ITEM = Summary(
    "item", ("description",), ("description",), ("Description",), has_qty=True
)
BRAND = Summary(
    "brand", ("brand",), ("brand",), ("Brand",), ranked_by="sales", is_short=True
)
SUMMARIES = (CUSTOMER, PRODUCT, ITEM, BRAND)

MONTHLY = ("report_month", "currency")
WHOLE_PERIOD = ("currency",)

_MEASURES = {
    "qty": QUANTITY_SUM_TYPE,
    "sales": AMOUNT_SUM_TYPE,
    "costed_sales": AMOUNT_SUM_TYPE,
    "margin": MARGIN_TYPE,
}
_RATIOS = ("margin_rate", "coverage", "sales_share", "margin_share")


def margin_summaries(
    deliveries: DataFrame,
    costs: DataFrame,
    summaries: Sequence[Summary] = SUMMARIES,
    period: Period = ALL_TIME,
    currencies: Sequence[str] = CURRENCIES,
    scope: Sequence[str] = MONTHLY,
    keep_null_labels: bool = False,
) -> DataFrame:
    """Price and summarise a period's deliveries; see :func:`summarize` for the output format.

    Item-level summaries are pre-aggregated before the cost join. Buyer summaries are aggregated after it,
    since there are nearly as many distinct (buyer, item) pairs as there are lines.
    """
    buyer_summaries = [summary for summary in summaries if "buyer" in summary.labels]
    item_summaries = [
        summary for summary in summaries if summary not in buyer_summaries
    ]
    aggregates = []
    if buyer_summaries:
        priced = line_margins(deliveries, costs, period, currencies)
        aggregates.append(_group_sums(priced, buyer_summaries, scope, keep_null_labels))
    if item_summaries:
        labels = sorted(
            {label for summary in item_summaries for label in summary.labels}
            - {"item_code"}
        )
        priced = pooled_margins(deliveries, costs, labels, period, currencies)
        aggregates.append(_group_sums(priced, item_summaries, scope, keep_null_labels))
    return _ranked(reduce(DataFrame.unionByName, aggregates), summaries, scope)


def summarize(
    priced: DataFrame,
    summaries: Sequence[Summary] = SUMMARIES,
    scope: Sequence[str] = MONTHLY,
    keep_null_labels: bool = False,
) -> DataFrame:
    """Aggregate priced rows in a single pass to one row per scope, ``summary_name`` and ``label1``/``label2``.

    Each summary has its total row at ``row_pos`` 1. Lines with a null label are excluded from that summary
    and its total, so totals can differ between summaries. Set ``keep_null_labels`` to keep them as a group.
    """
    return _ranked(
        _group_sums(priced, summaries, scope, keep_null_labels), summaries, scope
    )


def summary_table(
    summary_rows: DataFrame, summary: Summary, scope: Sequence[str] = MONTHLY
) -> DataFrame:
    """Select one summary from the output of :func:`summarize` and rename its labels to ``summary.columns``."""
    labels = (
        f"label{index} AS {column}"
        for index, column in enumerate(summary.columns, start=1)
    )
    measures = (name for name in _MEASURES if summary.has_qty or name != "qty")
    selected_rows = summary_rows.filter(F.col("summary_name") == summary.name)
    return selected_rows.selectExpr(
        *scope, "is_total", *labels, *measures, *_RATIOS, "row_pos"
    )


def unranked_summary(
    priced: DataFrame, label: str, scope: Sequence[str] = MONTHLY
) -> DataFrame:
    """Compute sums and rates per label value (including null) plus a total row, without ranking."""
    aggregates = priced.groupBy(*scope, label).agg(*margin_sums())
    return (
        aggregates.withColumn("is_total", F.explode(F.lit([False, True])))
        .groupBy(
            *scope, "is_total", F.expr(f"if(is_total, '{TOTAL}', {label}) AS {label}")
        )
        .agg(*margin_sums())
        .select("*", margin_rate(), coverage())
    )


def _group_sums(
    priced: DataFrame,
    summaries: Sequence[Summary],
    scope: Sequence[str],
    keep_null_labels: bool,
) -> DataFrame:
    """Explode each row into one row per summary and aggregate. ``qty`` is null for summaries without ``has_qty``."""

    def to_struct(summary: Summary) -> Column:
        label1, label2, *_ = *map(F.col, summary.labels), F.lit(None).cast("string")
        return F.struct(
            F.lit(summary.name).alias("summary_name"),
            label1.alias("label1"),
            label2.alias("label2"),
            (
                F.expr("coalesce(qty, 0)")
                if summary.has_qty
                else F.lit(None).cast(QUANTITY_TYPE)
            ).alias("qty"),
            any_null(summary.labels).alias("lacks_label"),
        )

    exploded = priced.select(
        *scope,
        "sales",
        "costed_sales",
        "margin",
        F.inline(F.array(*map(to_struct, summaries))),
    )
    filtered = exploded if keep_null_labels else exploded.filter("NOT lacks_label")
    return filtered.groupBy(*scope, "summary_name", "label1", "label2").agg(
        F.sum("qty").cast(QUANTITY_SUM_TYPE).alias("qty"), *margin_sums()
    )


def _ranked(
    aggregates: DataFrame, summaries: Sequence[Summary], scope: Sequence[str]
) -> DataFrame:
    """Rank each summary's groups, prepend a total row and add the ratio columns."""
    measure = select_by_name(
        "summary_name",
        {summary.name: F.col(summary.ranked_by) for summary in summaries},
    )
    # Sort on a double first: it resolves nearly every comparison and is far cheaper than decoding two wide decimals.
    aggregates = aggregates.withColumn("rough_measure", measure.cast("double"))
    order_by = [F.desc("rough_measure"), measure.desc(), "label1", "label2"]
    if all(summary.is_short for summary in summaries):
        w = Window.partitionBy(*scope, "summary_name")
        totals = {f"total_{name}": F.sum(name).over(w) for name in _MEASURES}
        ranked = aggregates.withColumns(
            totals
            | {"row_pos": F.row_number().over(w.orderBy(*order_by)).cast("bigint")}
        )
    else:
        ranked = with_running_totals(
            aggregates,
            [*scope, "summary_name"],
            order_by,
            list(_MEASURES),
            few_scopes=True,
        )

    has_two_labels = F.col("summary_name").isin(
        [summary.name for summary in summaries if len(summary.labels) == 2]
    )
    total_row = {
        "label1": F.lit(TOTAL),
        "label2": F.when(has_two_labels, ALL_TYPES),
        **{
            name: F.col(f"total_{name}").cast(data_type)
            for name, data_type in _MEASURES.items()
        },
    }
    is_total = F.col("is_total")
    return (
        # The summary totals are already on every row, so explode the first row to produce the total row.
        ranked.withColumn(
            "is_total",
            F.expr("explode(if(row_pos = 1, array(true, false), array(false)))"),
        )
        .withColumns(
            {
                name: F.when(is_total, total).otherwise(F.col(name))
                for name, total in total_row.items()
            }
        )
        .select(
            *scope,
            "summary_name",
            F.expr("if(is_total, 1, row_pos + 1) AS row_pos"),
            "is_total",
            *total_row,
            margin_rate(),
            coverage(),
            ratio("sales", "total_sales").alias("sales_share"),
            ratio("margin", "total_margin").alias("margin_share"),
        )
    )
