"""Generate a synthetic dataset dominated by edge cases.

Values are sampled from short lists so that nulls, whitespace padding, ties, duplicates and zero sums occur in
every combination. The data is skewed: one item and one buyer each account for a third of the lines.
"""

from __future__ import annotations

import random
from pathlib import Path

from marginmill import schemas
from tests.support.rows import write_table

CODES = [
    None,
    "",
    " ",
    "a",
    *"ABCDEFGHIJKLMNOP",
    " A",
    "B\t",
    "\xa0C",
    "D\N{IDEOGRAPHIC SPACE}",
    " Q ",
    "Q",
    "R",
    "7",
]
LABELS = [None, "", "TOTAL", "ALL", "ETC", "Others", "others", 'x, "y"\nz', " x"]
# These two sort differently by code point than by UTF-16 code unit.
LABELS += ["\N{REPLACEMENT CHARACTER}", "\N{TRACTOR}"]
CELLS = [None, "", "-", "0", "-4", "NaN", "#DIV/0!", "1,200", "1e30", "0.0004"]
CELLS += ["3", "7", " 12.5\xa0", "+.5e2", "99.9999995"]
NUMBERS = [None, 0, 1, 1, 2, -1, -2, 0.5, 2.5, 10, 100, 250.125]
DAYS = [
    "2025-10-31",
    "2025-11-14",
    "2025-11-15",
    "2025-12-31",
    "2026-01-01",
    "2026-02-28",
    "2026-03-01",
    "2026-05-31",
    "2026-06-01",
    "2026-06-30",
    "2026-07-01",
]
SNAPSHOT_MONTHS = [
    "2025-11-01",
    "2025-12-01",
    "2026-01-01",
    "2026-04-01",
    "2026-05-01",
    "2026-06-01",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0, n_lines: int = 1_500) -> None:
    choice = random.Random(seed).choice

    def random_timestamp() -> str:
        return choice(DAYS) + choice(["", " 23:59:59.999999", " 23:59:59.999998"])

    def random_ledger_row() -> dict:
        numeric_cells = {
            column: choice(CELLS + [None] * 8)
            for column in schemas.LEDGER_NUMERIC_COLUMNS
        }
        return {
            "currency": choice(["IDR", "IDR", "USD", "USD", "EUR"]),
            "item_code": choice(CODES),
            **numeric_cells,
        }

    deliveries = [
        {
            "delivery_no": choice(range(-3, 200)),
            "line_no": choice([1, 2, 3]),
            "delivery_ts": choice([None, *(random_timestamp() for _ in range(9))]),
            "posted_ts": random_timestamp(),
            **{
                column: choice(LABELS)
                for column in ("brand", "description", "type2", "type3", "remarks")
            },
            "buyer": choice(["x", choice(LABELS), choice(LABELS)]),
            "item_code": choice(["A", choice(CODES), choice(CODES)]),
            **{
                measure: choice(NUMBERS)
                for measure in ("qty", "amount_idr", "amount_usd")
            },
        }
        for _ in range(n_lines)
    ]
    null_dimensions_row = {
        "delivery_no": 1,
        "delivery_ts": "2025-08-08",
        **dict.fromkeys(schemas.LINE_DIMENSIONS),
    }
    write_table(data_dir, schemas.DELIVERIES, deliveries)
    write_table(
        data_dir,
        schemas.DELIVERIES,
        [*deliveries[: n_lines // 10], null_dimensions_row],
    )
    write_table(
        data_dir,
        schemas.INVENTORY_LEDGER,
        [random_ledger_row() | {"description": choice(LABELS)} for _ in range(90)],
    )
    snapshots = [
        random_ledger_row() | {"snapshot_month": choice(SNAPSHOT_MONTHS)}
        for _ in range(600)
    ]
    write_table(data_dir, schemas.LEDGER_SNAPSHOTS, snapshots)
    write_table(
        data_dir,
        schemas.COST_OVERRIDES,
        [
            {
                "item_code": choice(CODES),
                "price_idr": choice(CELLS),
                "price_usd": choice(CELLS),
            }
            for _ in range(25)
        ],
    )
    invoices = [
        {
            "invoice_no": choice(range(100)),
            "invoice_date": choice([None, *DAYS]),
            "supplier_name": choice([None, "s", "s", "t"]),
            "item_code": choice(["A", choice(CODES)]),
            "qty": choice([None, 0, 1, 1, -1, 2.5]),
            "unit_price": choice([None, 0, 10, 10, -10, 5, 4.999999, 1]),
            "is_incidental": choice([None, True, False]),
        }
        for _ in range(n_lines // 2)
    ]
    write_table(data_dir, schemas.AP_INVOICES, invoices)
    write_table(
        data_dir,
        schemas.ITEM_RENAMES,
        [{"old_code": choice(CODES), "new_code": choice(CODES)} for _ in range(18)],
    )


def write_empty_tables(data_dir: Path) -> None:
    for schema in vars(schemas).values():
        if isinstance(schema, schemas.TableSchema):
            write_table(data_dir, schema, [])
