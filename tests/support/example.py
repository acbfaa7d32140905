"""A small one-month sample dataset whose expected report was calculated by hand.

USD sales are a tenth of the IDR sales and USD costs an eighth of the IDR costs.
"""

from __future__ import annotations

from decimal import Decimal

from tests.support.rows import make_records

_IDR_LEDGER = make_records(
    "item_code unit_cost end_qty end_amount begin_qty begin_amount receipt_qty receipt_amount landed_amount",
    (None, "Unit Cost", "Qty", "Amount", None, None, None, None, None),
    ("A", "50", None, None, None, None, None, None, None),
    ("A", "60", None, None, None, None, None, None, None),
    ("A", "0", None, None, None, None, None, None, None),
    ("B", "0", "10", "300", "10", "990", None, None, None),
    ("C", None, "-5", "-150", "4", "80", None, None, None),
    ("D", "-", None, None, None, None, "5", "200", "25"),
    ("E", "0", None, None, None, None, "5", "0", "50"),
    ("F", "0", None, None, None, None, None, None, None),
    ("G", "0", None, None, None, None, None, None, None),
)


def _to_usd(row: dict) -> dict:
    amounts = {
        name: cell
        for name, cell in row.items()
        if name.endswith(("cost", "amount")) and (cell or "").isdigit()
    }
    return (
        row
        | {"currency": "USD"}
        | {name: str(Decimal(cell) / 8) for name, cell in amounts.items()}
    )


LEDGER = [*_IDR_LEDGER, *map(_to_usd, _IDR_LEDGER)]

OVERRIDES = make_records(
    "item_code price_idr price_usd",
    ("A", "1", "0.125"),
    (" F ", "70", "8.75"),
    ("G", "tbd", None),
)

DELIVERIES = [
    row | {"amount_usd": row["amount_idr"] / 10}
    for row in make_records(
        "delivery_ts buyer brand item_code description type2 type3 qty amount_idr",
        ("2026-06-01", "X", "b1", "A", "a", "t1", "Tire", 2, 200),
        ("2026-06-05", "X", "b1", "B", "b", "t2", "Tire", 10, 400),
        ("2026-06-10", "Y", None, "C", "c", "t1", "Others", 5, 250),
        ("2026-06-15", "Y", "b2", "D", "d", "t1", "Tube", -1, -50),
        ("2026-06-20", None, "b2", "E", "e", "t1", "Tube", 3, 60),
        ("2026-06-25", "Z", "b3", "G", "g", "t1", "Tire", 4, 30),
        ("2026-06-26", "Z", None, "H", "h", "t1", "Tire", 1, 10),
        ("2026-06-30 14:00:00", "Y", "b1", "F", "f", "t2", "Tire", 1, 100),
        ("2026-07-01", "X", "b1", "A", "a", "t1", "Tire", 1, 100),
    )
]
