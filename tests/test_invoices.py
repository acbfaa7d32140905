"""Check order-dependent invoice calculations against plain Python, with one hot key spanning many partitions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import median_low

from pytest import approx

from marginmill.operators import invoices
from marginmill.schemas import AP_INVOICES, DELIVERIES
from tests.support.rows import make_records, table, values


def random_invoices(count: int, prices: list) -> list[dict]:
    choice = random.Random(1).choice
    dates = [
        None,
        *(date(2025, 12, 1) + timedelta(offset) for offset in range(0, 120, 3)),
    ]
    return [
        {
            "line_id": line_id,
            "invoice_date": choice(dates),
            "supplier_name": choice(["s"] * 8 + ["t", None]),
            "item_code": choice(["hot"] * 7 + ["a", "b", None]),
            "qty": choice([2, 2, 2, 2, -2, -2, 0, 3, None]),
            "unit_price": choice(prices),
        }
        for line_id in range(count)
    ]


def is_purchase(line: dict) -> bool:
    return (line["qty"] or 0) > 0 and (line["unit_price"] or 0) > 0


def test_latest_invoice_cost_includes_cancellations(spark):
    rows = make_records(
        "item_code invoice_date qty unit_price",
        ("A", "2026-01-02", 1, 100),
        ("A", "2026-01-03", 2, 130),
        ("A", "2026-01-03", 2, -130),
        ("A", None, 5, 0),
    )
    lines = table(spark, AP_INVOICES, rows)
    assert values(invoices.latest_invoice_cost(lines), "line_id unit_cost") == [
        (3, -130)
    ]
    assert values(invoices.weighted_invoice_cost(lines), "line_count unit_cost") == [
        (2, 120)
    ]


def test_cancellations_match_purchases_in_lifo_order(large_scale):
    lines = random_invoices(3_000, [10] * 6 + [-10, -10, 0, None])
    unmatched, expected = defaultdict(list), []
    for line in sorted(
        lines, key=lambda line: (line["invoice_date"] or date.min, line["line_id"])
    ):
        if line["qty"] is None or line["unit_price"] is None:
            continue
        match_key = (
            line["supplier_name"],
            line["item_code"],
            abs(line["qty"]),
            abs(line["unit_price"]),
        )
        if line["qty"] < 0 or line["unit_price"] < 0:
            expected.append(
                (
                    line["line_id"],
                    unmatched[match_key].pop() if unmatched[match_key] else None,
                )
            )
        elif is_purchase(line) and None not in match_key:
            unmatched[match_key].append(line["line_id"])

    pairs = invoices.cancellation_pairs(table(large_scale, AP_INVOICES, lines))
    assert values(pairs, "line_id purchase_line_id") == sorted(expected)


def test_median_price_is_exact(large_scale):
    lines = random_invoices(2_000, [None, *range(-5, 400)])
    expected = [
        (
            code,
            median_low(
                line["unit_price"]
                for line in lines
                if line["item_code"] == code and is_purchase(line)
            ),
        )
        for code in ("a", "b", "hot")
    ]
    defects = invoices.invoice_defects_by_item(table(large_scale, AP_INVOICES, lines))
    assert values(defects, "item_code median_price") == expected


def test_moving_average_cost_handles_stockout_and_restock(spark):
    purchases = make_records(
        "invoice_date qty unit_price",
        ("2026-02-01", 10, 100),
        ("2026-02-20", 3, 200),
        ("2026-04-09", 1, 50),
    )
    sales = make_records(
        "delivery_ts qty",
        ("2026-01-05", -2),
        ("2026-02-01", 3),
        ("2026-03-01", 99),
        ("2026-03-02", -1),
    )
    average_costs = invoices.moving_average_cost(
        table(spark, AP_INVOICES, [row | {"item_code": "A"} for row in purchases]),
        table(spark, DELIVERIES, [row | {"item_code": "A"} for row in sales]),
    )
    assert values(average_costs, "report_month end_stock average_cost") == [
        (date(2026, 1, 1), 2, None),
        (date(2026, 2, 1), 12, approx(125)),
        (date(2026, 3, 1), 1, approx(125)),
        (date(2026, 4, 1), 2, approx(87.5)),
    ]


def test_margin_uses_purchase_price_as_of_delivery_date(spark):
    purchases = make_records(
        "invoice_date unit_price",
        ("2026-06-02", 10),
        ("2026-06-02", 20),
        ("2026-06-04", 40),
        (None, 5),
    )
    sales = [{"delivery_ts": f"2026-06-0{day}", "amount_idr": 100} for day in (1, 2, 3)]
    one_unit = {"item_code": "A", "qty": 1}
    margins = invoices.margin_at_purchase_price(
        table(spark, DELIVERIES, [row | one_unit for row in sales]),
        table(spark, AP_INVOICES, [row | one_unit for row in purchases]),
    )
    assert values(margins, "line_count costed_lines costed_sales margin") == [
        (3, 2, 200, Decimal(160))
    ]


def test_net_cost_excludes_labelled_and_unlabelled_incidental_charges(spark):
    rows = make_records(
        "item_code unit_price is_incidental",
        ("labelled", 100, None),
        ("labelled", 15, True),
        ("labelled dear", 100, None),
        ("labelled dear", 90, True),
        ("outnumbered", 100, None),
        ("outnumbered", 15, None),
        ("outnumbered", 10, None),
        ("reviewed bargain", 100, None),
        ("reviewed bargain", 40, False),
        ("unlabelled", 100, None),
        ("unlabelled", 15, None),
    )
    costs = invoices.net_invoice_cost(
        table(spark, AP_INVOICES, [row | {"qty": 1} for row in rows])
    )
    expected = {row["item_code"]: 100 for row in rows} | {"reviewed bargain": 70}
    assert dict(values(costs, "item_code unit_cost")) == expected
