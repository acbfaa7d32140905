"""Margin analyses beyond the monthly report: trend, bridge, customer concentration, cube and reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.cases import any_null
from marginmill.functions.months import month_label, month_index
from marginmill.functions.numbers import (
    difference,
    exact_sum,
    exact_sums,
    price_times_sum,
    ratio,
)
from marginmill.operators.lines import (
    line_weight,
    margin_rate,
    margin_sums,
    sales_lines,
    with_report_labels,
)
from marginmill.scale.ordering import with_running_totals
from marginmill.scale.sizes import fits_one_task, estimate_task_count
from marginmill.scale.sketches import rollup_sketches
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    BASE_CURRENCY,
    CURRENCIES,
    MARGIN_TYPE,
    QUANTITY_SUM_TYPE,
    currency_column_name,
)
from marginmill.storage.scratch import stage

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
_SKETCH_BITS = 14


def margin_trend(priced: DataFrame) -> DataFrame:
    """Compute each brand's monthly margin, month-over-month change, year-to-date totals and trailing-quarter rate."""
    month_window = Window.partitionBy("currency", "brand").orderBy("month_no")
    ytd_window = Window.partitionBy(
        "currency", "brand", F.year("report_month")
    ).orderBy("month_no")
    quarter_window = month_window.rangeBetween(-2, 0)
    previous_margin = F.max("margin").over(month_window.rangeBetween(-1, -1))
    return (
        priced.groupBy("report_month", "currency", "brand")
        .agg(*margin_sums())
        .withColumn("month_no", month_index("report_month"))
        .select(
            "report_month",
            "currency",
            "brand",
            "sales",
            "margin",
            previous_margin.alias("previous_margin"),
            difference("margin", previous_margin).alias("margin_change"),
            F.sum("sales").over(ytd_window).cast(AMOUNT_SUM_TYPE).alias("ytd_sales"),
            F.sum("margin").over(ytd_window).alias("ytd_margin"),
            ratio(
                F.sum("margin").over(quarter_window),
                F.sum("costed_sales").over(quarter_window),
            ).alias("trailing_rate"),
        )
    )


def margin_bridge(priced: DataFrame) -> DataFrame:
    """Decompose the month-over-month margin change into volume, price, cost and other effects.

    The first three are measured on items with a positive quantity in both months. The input should be priced with
    monthly costs, since a static cost table produces no cost effect.
    """
    items = priced.groupBy("report_month", "currency", "item_code").agg(
        exact_sum(F.expr("if(margin IS NOT NULL, qty, null)"), QUANTITY_SUM_TYPE).alias(
            "qty"
        ),
        exact_sum(F.expr("if(margin IS NOT NULL, sales, null)"), AMOUNT_SUM_TYPE).alias(
            "sales"
        ),
        F.max("unit_cost").alias("unit_cost"),
        *exact_sums(margin=MARGIN_TYPE),
    )
    previous_price = "double(before.sales) / double(before.qty)"
    effects = {
        "volume_effect": F.expr(
            f"double(qty - before.qty) * ({previous_price} - double(before.unit_cost))"
        ),
        "price_effect": F.expr(f"double(sales) - double(qty) * {previous_price}"),
        "cost_effect": price_times_sum(F.expr("before.unit_cost - unit_cost"), "qty"),
        "explained": difference("margin", "before.margin"),
    }
    is_comparable = F.expr("qty > 0 AND before.qty > 0")
    monthly_totals = (
        items.withColumn(
            "before",
            _previous_month_values(
                ["currency", "item_code"], ["qty", "sales", "unit_cost", "margin"]
            ),
        )
        .withColumns(
            {name: F.when(is_comparable, effect) for name, effect in effects.items()}
        )
        .groupBy("report_month", "currency")
        .agg(
            *exact_sums(
                margin=MARGIN_TYPE,
                volume_effect="double",
                price_effect="double",
                cost_effect=MARGIN_TYPE,
                explained=MARGIN_TYPE,
            )
        )
    )
    return (
        monthly_totals.withColumn(
            "before", _previous_month_values(["currency"], ["margin"])
        )
        .filter("before IS NOT NULL")
        .withColumn("margin_change", difference("margin", "before.margin"))
        .select(
            "report_month",
            "currency",
            "margin_change",
            "volume_effect",
            "price_effect",
            "cost_effect",
            difference("margin_change", "explained").alias("other_effect"),
        )
    )


def customer_concentration(priced: DataFrame) -> DataFrame:
    """Rank buyers by margin within each currency and compute their cumulative share of total margin."""
    buyers = (
        priced.filter("buyer IS NOT NULL")
        .groupBy("currency", "buyer")
        .agg(*exact_sums(sales=AMOUNT_SUM_TYPE, margin=MARGIN_TYPE))
    )
    return with_running_totals(
        buyers, ["currency"], [F.desc("margin"), "buyer"], ["margin"], few_scopes=True
    ).select(
        "currency",
        "buyer",
        "sales",
        "margin",
        "row_pos",
        F.col("running_margin").alias("cumulative_margin"),
        ratio("running_margin", "total_margin").alias("cumulative_share"),
    )


def margin_cube(priced: DataFrame) -> DataFrame:
    """Aggregate each currency over all 16 grouping sets of month, brand, product and buyer.

    ``rolled_up`` is a grouping ID bitmask (month 8, brand 4, product 2, buyer 1) that distinguishes subtotal nulls
    from missing labels. Lines are aggregated once, at the finest grain. Grouping sets without buyer are derived from
    the much smaller aggregate across all buyers. Each partition is sorted by currency, grouping ID and dimensions.
    """
    dim_bits = {"report_month": 8, "brand": 4, "type3": 2}
    measures = {
        "line_count": "bigint",
        "sales": AMOUNT_SUM_TYPE,
        "costed_sales": AMOUNT_SUM_TYPE,
        "margin": MARGIN_TYPE,
    }
    # Dimension labels dominate row size, so pivot the known currencies into columns of one row. Any other currency
    # gets separate rows and uses the base currency's columns.
    is_known_currency = F.col("currency").isin(*CURRENCIES)
    lines = priced.withColumns(
        {
            "line_count": line_weight(priced),
            "rolled_up": F.lit(0),
            "place": F.when(is_known_currency, F.col("currency")).otherwise(
                BASE_CURRENCY
            ),
            "currency": F.when(is_known_currency, BASE_CURRENCY).otherwise(
                F.col("currency")
            ),
        }
    )
    pivot_cols = {
        currency_column_name(name, code): (name, code)
        for code in CURRENCIES
        for name in measures
    }
    lines = lines.withColumns(
        {
            alias: F.when(F.col("place") == code, F.col(name))
            for alias, (name, code) in pivot_cols.items()
        }
    )
    sums = exact_sums(
        **{alias: measures[name] for alias, (name, _) in pivot_cols.items()}
    )

    def aggregate_grouping_sets(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("rolled_up", F.expr("explode(sequence(rolled_up, 15, 2))"))
            .withColumns(
                {
                    name: F.expr(f"if(rolled_up & {bit} = 0, {name}, null)")
                    for name, bit in dim_bits.items()
                }
            )
            .groupBy("currency", "rolled_up", *dim_bits, "buyer")
            .agg(*sums)
        )

    def build_currency_struct(code: str) -> Column:
        currency = F.col("currency") if code == BASE_CURRENCY else F.lit(code)
        return F.struct(
            currency.alias("currency"),
            *(F.col(currency_column_name(name, code)).alias(name) for name in measures),
        )

    finest_grain = lines.groupBy("currency", "rolled_up", *dim_bits, "buyer").agg(*sums)
    by_buyer = stage(finest_grain.sortWithinPartitions("buyer", *dim_bits))
    across_buyers = stage(
        by_buyer.groupBy("currency", *dim_bits)
        .agg(*sums)
        .selectExpr("*", "string(null) AS buyer", "1 AS rolled_up")
    )
    # No single buyer has more rows than the aggregate across buyers. If that fits in one task, it is safe to
    # repartition by buyer first, so the 8x exploded rows are aggregated without another shuffle.
    if fits_one_task(across_buyers):
        by_buyer = by_buyer.repartition(
            estimate_task_count(by_buyer, by_buyer.count() * len(CURRENCIES)), "buyer"
        )
    return (
        aggregate_grouping_sets(by_buyer)
        .unionByName(aggregate_grouping_sets(across_buyers))
        .select(
            "rolled_up",
            *dim_bits,
            "buyer",
            F.inline(F.array(*map(build_currency_struct, CURRENCIES))),
        )
        .filter("line_count > 0")
        .select("currency", "rolled_up", *dim_bits, "buyer", *measures, margin_rate())
        .sortWithinPartitions("currency", "rolled_up", "buyer", *dim_bits)
    )


def buyer_item_reach(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct counts of buyers, items and buyer-item pairs per brand, by month and across all months."""
    distinct_keys = {
        "buyer_count": ["buyer"],
        "item_count": ["item_code"],
        "pair_count": ["buyer", "item_code"],
    }

    def build_sketch(columns: list[str]) -> Column:
        # Hash first because HLL sketches ignore empty strings. Nulls also get a hash, so exclude them explicitly.
        return F.hll_sketch_agg(
            F.when(~any_null(columns), F.xxhash64(*columns)), _SKETCH_BITS
        )

    sketches = rollup_sketches(
        with_report_labels(sales_lines(deliveries)),
        "brand",
        "report_month",
        build=[
            F.count("*").alias("line_count"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in distinct_keys.items()
            ),
        ],
        merge=[
            *exact_sums(line_count="bigint"),
            *(F.hll_union_agg(name).alias(name) for name in distinct_keys),
        ],
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in distinct_keys)
    return sketches.select(
        "brand",
        month_label("report_month").alias("month_label"),
        "line_count",
        *estimates,
    )


def _previous_month_values(partition_cols: list[str], columns: list[str]) -> Column:
    """Return a struct of ``columns`` from the group's previous calendar month, or null if that month has no row."""
    previous = F.lag(F.struct("report_month", *columns)).over(
        Window.partitionBy(*partition_cols).orderBy("report_month")
    )
    return F.when(
        F.add_months(previous["report_month"], 1) == F.col("report_month"), previous
    )
