"""Resolve unit costs from the inventory ledger, falling back to manual overrides for items without a cost.

A *cost table* has one row per ``currency`` and ``item_code``, with ``unit_cost`` and ``cost_source``. A
*monthly* cost table has ``report_month`` in its key as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.cases import first_matching_label
from marginmill.functions.months import month_index
from marginmill.functions.numbers import parse_decimal, compute_unit_price
from marginmill.functions.text import trim_whitespace
from marginmill.schemas import (
    CURRENCIES,
    INVENTORY_LEDGER,
    LEDGER_NUMERIC_COLUMNS,
    PRICE_TYPE,
    currency_column_name,
    require_columns,
)

UNIT = "unit"
OVERRIDE = "override"
NO_COST = "none"

# (amount, quantity) columns used to derive a unit cost when a ledger row has none, in priority order.
FALLBACK_TIERS = {
    "ending": ("end_amount", "end_qty"),
    "beginning": ("begin_amount", "begin_qty"),
    "receipt": ("receipt_amount", "receipt_qty"),
    "landed": ("landed_amount", "receipt_qty"),
}


def parse_ledger_cells(ledger: DataFrame) -> DataFrame:
    """Parse the ledger's numeric columns as decimals."""
    return ledger.withColumns(_decimal_cell_columns(ledger))


def cost_waterfall(ledger: DataFrame) -> DataFrame:
    """Replace the ledger's numeric columns with the resolved ``unit_cost`` and its ``cost_source`` tier.

    Both are null where no tier applies. Parsing is expensive, so the fallback columns are parsed only
    for rows without a positive unit cost.
    """
    INVENTORY_LEDGER.require(ledger)
    decimal_cols = _decimal_cell_columns(ledger)
    needs_fallback = F.expr("(unit_cost > 0) IS NOT TRUE")
    tiers = {UNIT: F.expr("if(unit_cost > 0, unit_cost, null)")}
    tiers |= {
        name: compute_unit_price(amount, qty)
        for name, (amount, qty) in FALLBACK_TIERS.items()
    }
    return (
        ledger.withColumn("unit_cost", decimal_cols.pop("unit_cost"))
        .withColumns(
            {
                name: F.when(needs_fallback, value)
                for name, value in decimal_cols.items()
            }
        )
        .withColumns({f"_{name}": cost for name, cost in tiers.items()})
        .select(
            *(
                column
                for column in ledger.columns
                if column not in LEDGER_NUMERIC_COLUMNS
            ),
            F.coalesce(*(f"_{name}" for name in tiers)).alias("unit_cost"),
            first_matching_label(
                {name: F.expr(f"_{name} IS NOT NULL") for name in tiers}
            ).alias("cost_source"),
        )
    )


def last_costed_row(*fields: str) -> Column:
    """Return an aggregate for the max struct of ``fields``, cost and source over rows with a positive cost.

    The predicate is inside the aggregate because Spark would push a filter below the cost waterfall and
    parse every value several times.
    """
    return F.expr(
        f"max(if(unit_cost > 0, struct({', '.join(fields)}, unit_cost, cost_source), null))"
    )


def override_prices(
    overrides: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Unpivot overrides to one row per entry and ``currency``, with a trimmed code and a numeric ``price``.

    A currency without a price column gets null prices. Input already in long format is returned unchanged.
    """
    require_columns(overrides, ["source_row", "item_code"], "cost_overrides")
    columns = overrides.columns
    if {"currency", "price"} <= set(columns):
        return overrides
    price_cols = {
        currency: currency_column_name("price", currency) for currency in currencies
    }
    stack_args = ", ".join(
        f"'{cur}', string({col if col in columns else 'null'})"
        for cur, col in price_cols.items()
    )
    return overrides.selectExpr(
        *file_order_columns(overrides),
        "item_code",
        f"stack({len(price_cols)}, {stack_args}) AS (currency, price)",
    ).withColumns(
        {
            "item_code": trim_whitespace("item_code"),
            "price": parse_decimal("price", PRICE_TYPE),
        }
    )


def valid_override_prices(
    overrides: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Return the rows of :func:`override_prices` with a non-null item code and price."""
    return override_prices(overrides, currencies).filter(
        "item_code IS NOT NULL AND price IS NOT NULL"
    )


def override_costs(
    overrides: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Build a cost table from overrides only, using the last parseable price even if it is zero or negative."""
    return (
        valid_override_prices(overrides, currencies)
        .groupBy("currency", "item_code")
        .agg(
            F.expr(f"max_by(price, {file_position_expr(overrides)}) AS unit_cost"),
            F.lit(OVERRIDE).alias("cost_source"),
        )
    )


def resolve_costs(
    ledger: DataFrame,
    overrides: DataFrame | None = None,
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Build a cost table from the current ledger, falling back to overrides in ``currencies`` for uncosted items.

    Duplicate codes resolve to the last row with a positive cost. An override never replaces a ledger cost,
    and is dropped if the ledger has a cost for the same code after trimming whitespace.
    """
    return _resolve(
        ledger,
        None if overrides is None else valid_override_prices(overrides, currencies),
    )


def resolve_monthly_costs(
    snapshots: DataFrame,
    overrides: DataFrame | None = None,
    months: Sequence[date] = (),
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Build a monthly cost table from ledger snapshots, falling back to overrides in ``months``.

    Costs are not forward-filled, so a month without a snapshot has override costs only.
    """
    month_col = F.explode(F.lit(list(months)).cast("array<date>"))
    prices = (
        None
        if overrides is None
        else valid_override_prices(overrides, currencies).withColumn(
            "report_month", month_col
        )
    )
    return _resolve(
        snapshots.withColumnRenamed("snapshot_month", "report_month"),
        prices,
        ["report_month"],
    )


def with_trimmed_codes(df: DataFrame) -> DataFrame:
    """Trim whitespace from item codes. Apply to both ledger and sales so that the join keys match."""
    return df.withColumn("item_code", trim_whitespace("item_code"))


def cost_preview(costs: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` costs by currency and item code, as a preview before running a report."""
    return costs.orderBy("currency", "item_code").limit(num_rows)


def cost_history(monthly_costs: DataFrame) -> DataFrame:
    """Collapse monthly costs into ranges of consecutive months with the same unit cost (gaps and islands)."""
    item_window = Window.partitionBy("currency", "item_code").orderBy("report_month")
    month = month_index("report_month")
    previous_cost = F.lag("unit_cost").over(item_window)
    extends_range = (F.lag(month).over(item_window) == month - 1) & (
        previous_cost == F.col("unit_cost")
    )
    return (
        monthly_costs.withColumns(
            {"previous_cost": previous_cost, "continues": extends_range}
        )
        .withColumn(
            "first_month",
            F.expr("max(if(continues, null, report_month))").over(item_window),
        )
        .groupBy("currency", "item_code", "first_month")
        .agg(
            F.max("report_month").alias("last_month"),
            F.count("*").alias("month_count"),
            F.max("unit_cost").alias("unit_cost"),
            F.min_by("previous_cost", "report_month").alias("previous_cost"),
        )
    )


def _resolve(
    ledger: DataFrame, prices: DataFrame | None, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Resolve costs from ledger rows and override prices in a single aggregation.

    A costed row with a padded code is also emitted under the trimmed code with a null position, which
    suppresses the override without supplying a cost. Tiers are encoded as integers because a string
    would force a sort-based aggregation.
    """
    keys = [*extra_keys, "currency", "item_code"]
    tiers = F.lit([UNIT, *FALLBACK_TIERS])
    code_variants = F.array_distinct(F.array("item_code", trim_whitespace("item_code")))
    candidates = (
        cost_waterfall(ledger.filter("item_code IS NOT NULL"))
        .withColumn(
            "spelling", F.explode(F.when(F.expr("unit_cost > 0"), code_variants))
        )
        .select(
            *extra_keys,
            "currency",
            F.expr("spelling AS item_code"),
            F.expr(
                f"if(spelling = item_code, {file_position_expr(ledger)}, null) AS ledger_position"
            ),
            "unit_cost",
            F.array_position(tiers, F.col("cost_source")).alias("tier"),
        )
    )
    override_cost_sql = "null"
    if prices is not None:
        override_rows = prices.selectExpr(
            *keys, "price", f"{file_position_expr(prices)} AS list_position"
        )
        candidates = candidates.unionByName(override_rows, allowMissingColumns=True)
        override_cost_sql = (
            "if(count(unit_cost) = 0, max_by(price, list_position), null)"
        )
    ledger_source = F.get(tiers, F.expr("int(max_by(tier, ledger_position)) - 1"))
    return (
        candidates.groupBy(*keys)
        .agg(
            F.expr(
                f"coalesce(max_by(unit_cost, ledger_position), {override_cost_sql}) AS unit_cost"
            ),
            F.coalesce(ledger_source, F.lit(OVERRIDE)).alias("cost_source"),
        )
        .filter("unit_cost IS NOT NULL")
    )


def _decimal_cell_columns(ledger: DataFrame) -> dict[str, Column]:
    """Return a decimal expression per numeric ledger column. Columns ingested from workbooks need no parsing."""
    return {
        name: (
            F.col(name)
            if dtype == LEDGER_NUMERIC_COLUMNS[name]
            else parse_decimal(name, LEDGER_NUMERIC_COLUMNS[name])
        )
        for name, dtype in ledger.dtypes
        if name in LEDGER_NUMERIC_COLUMNS
    }


def file_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that define source order: ``file_id`` if present, then ``source_row``."""
    return ["file_id", "source_row"] if "file_id" in df.columns else ["source_row"]


def file_position_expr(df: DataFrame) -> str:
    """Return the source order as one SQL expression: the row number, or a struct of file ID and row number."""
    return f"({', '.join(file_order_columns(df))})"
