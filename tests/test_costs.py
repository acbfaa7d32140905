from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from marginmill import SchemaError, Tables, resolve_costs, resolve_monthly_costs
from marginmill.operators.costs import cost_history
from marginmill.operators.quality import override_audit
from marginmill.schemas import (
    COST_OVERRIDES,
    INVENTORY_LEDGER,
    LEDGER_NUMERIC_COLUMNS,
    LEDGER_SNAPSHOTS,
)
from tests.support.rows import make_records, table, values

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2026, month, 1) for month in range(1, 6))


def test_cost_tiers_fall_back_in_priority_order(example):
    assert values(
        example.costs.filter("currency = 'IDR'"), "item_code unit_cost cost_source"
    ) == [
        ("A", 60, "unit"),
        ("B", 30, "ending"),
        ("C", 20, "beginning"),
        ("D", 40, "receipt"),
        ("E", 10, "landed"),
        ("F", 70, "override"),
    ]


def test_overrides_apply_only_when_ledger_has_no_cost(spark):
    ledger = table(
        spark,
        INVENTORY_LEDGER,
        make_records("item_code unit_cost", ("padded ", "5"), ("unvalued", "0")),
    )
    overrides = make_records(
        "item_code price_idr",
        ("padded", "1"),
        ("unvalued", "2"),
        ("unvalued", "3"),
        ("unvalued", "ask"),
        ("free", "0"),
        (" ", "-4"),
        (None, "9"),
    )
    overrides = table(spark, COST_OVERRIDES, overrides)
    costs = resolve_costs(ledger, overrides)
    assert values(costs, "item_code unit_cost") == [
        ("", -4),
        ("free", 0),
        ("padded ", 5),
        ("unvalued", 3),
    ]
    assert values(
        override_audit(ledger, overrides, ["IDR"]), "source_row status conflicting"
    ) == [
        (1, "ledger_has_cost", False),
        (2, "superseded", True),
        (3, "applied", True),
        (4, "no_price", False),
        (5, "applied", False),
        (6, "applied", False),
        (7, "no_code", False),
    ]


def test_missing_price_column_skips_overrides_for_that_currency(example):
    costs = resolve_costs(
        example.inventory_ledger, example.cost_overrides.drop("price_usd")
    )
    assert values(costs.filter("cost_source = 'override'"), "currency item_code") == [
        ("IDR", "F")
    ]


def test_override_table_is_optional(spark, example, tmp_path):
    overrides = Tables(spark, tmp_path).cost_overrides
    assert overrides is None
    assert resolve_costs(example.inventory_ledger, overrides).count() == 10


def test_numeric_and_string_ledger_columns_resolve_to_same_costs(
    spark, example, tmp_path
):
    numeric_ledger = example.inventory_ledger.withColumns(
        {name: F.col(name).try_cast("double") for name in LEDGER_NUMERIC_COLUMNS}
    )
    numeric_ledger.write.parquet(f"{tmp_path}/inventory_ledger.parquet")
    costs = resolve_costs(
        Tables(spark, tmp_path).inventory_ledger, example.cost_overrides
    )
    assert values(costs) == values(example.costs)


def test_missing_ledger_column_raises_schema_error(example):
    with pytest.raises(SchemaError, match="landed_amount"):
        resolve_costs(example.inventory_ledger.drop("landed_amount"))


def test_file_order_takes_precedence_over_row_order(spark):
    rows = make_records("source_row item_code unit_cost", (99, "A", "1"), (7, "A", "2"))
    ledger = table(spark, INVENTORY_LEDGER, rows).selectExpr(
        "*", "bigint(unit_cost) AS file_id"
    )
    assert values(resolve_costs(ledger), "unit_cost") == [(2,)]


def test_monthly_costs_do_not_carry_forward(spark):
    rows = make_records(
        "snapshot_month item_code unit_cost", (JANUARY, "A", "5"), (JANUARY, "B", "6")
    )
    overrides = table(spark, COST_OVERRIDES, [{"item_code": "A", "price_idr": "9"}])
    costs = resolve_monthly_costs(
        table(spark, LEDGER_SNAPSHOTS, rows), overrides, [JANUARY, FEBRUARY]
    )
    expected = [(JANUARY, "A", 5), (JANUARY, "B", 6), (FEBRUARY, "A", 9)]
    assert values(costs, "report_month item_code unit_cost") == expected


def test_cost_history_splits_on_gap_or_cost_change_but_not_tier_change(spark):
    rows = make_records(
        "snapshot_month unit_cost end_amount end_qty",
        (JANUARY, "5", None, None),
        (FEBRUARY, None, "10", "2"),
        (APRIL, "5", None, None),
        (MAY, "6", None, None),
    )
    snapshots = table(
        spark, LEDGER_SNAPSHOTS, [row | {"item_code": "A"} for row in rows]
    )
    assert values(
        cost_history(resolve_monthly_costs(snapshots)),
        "first_month last_month unit_cost previous_cost",
    ) == [
        (JANUARY, FEBRUARY, 5, None),
        (APRIL, APRIL, 5, 5),
        (MAY, MAY, 6, 5),
    ]
