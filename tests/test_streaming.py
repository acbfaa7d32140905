"""Test streaming jobs on randomly ordered input batches, with restarts and micro-batch replays."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marginmill import schemas
from marginmill.queries import ingest, live
from marginmill.queries.catalog import cross_check_sql
from marginmill.sources.files import stream_workbook_folder
from marginmill.streaming.landing import WorkbookLanding
from marginmill.streaming.runner import run_available_now
from tests.support.comparison import assert_same_table, run_sql
from tests.support.rows import count_stored_rows, values, write_table
from tests.support.workbooks import build_delivery_sheet, build_workbook


def split_in_half(data_dir: str, schema: schemas.TableSchema) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{schema.name}.parquet")
    shuffled_indices = random.Random(4).sample(range(table.num_rows), table.num_rows)
    return [table.take(shuffled_indices[0::2]), table.take(shuffled_indices[1::2])]


def backdate(file: Path, days: int) -> None:
    timestamp = time.time() - days * 86_400
    os.utime(file, (timestamp, timestamp))


def land_file(input_dir: Path, schema: schemas.TableSchema, batch: pa.Table) -> None:
    """Write a file backdated to 90 days before the previous one, simulating a backfill from an archive."""
    write_table(input_dir, schema, batch)
    files = sorted((input_dir / f"{schema.name}.parquet").iterdir())
    backdate(files[-1], 90 * (len(files) - 1))


def delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink writes a micro-batch."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def arriving(data_dir, tmp_path) -> Path:
    """Create a streaming input directory seeded with the static tables."""
    input_dir = tmp_path / "arriving"
    for schema in (schemas.INVENTORY_LEDGER, schemas.COST_OVERRIDES):
        write_table(
            input_dir, schema, pq.read_table(f"{data_dir}/{schema.name}.parquet")
        )
    write_table(input_dir, schemas.LEDGER_SNAPSHOTS, [])
    return input_dir


def test_late_arriving_ledger_batches_reprice_sales(spark, data_dir, arriving, output):
    sales = split_in_half(data_dir, schemas.DELIVERIES)
    ledgers = split_in_half(data_dir, schemas.LEDGER_SNAPSHOTS)
    for i in range(2):
        for schema, batch in (
            (schemas.DELIVERIES, sales[i]),
            (schemas.LEDGER_SNAPSHOTS, ledgers[i]),
        ):
            land_file(arriving, schema, batch)
            actual = live.stream_snapshot_costing(spark, arriving, output).toArrow()
            assert_same_table(
                actual, run_sql(cross_check_sql("stream_snapshot_costing"), arriving)
            )
        delete_last_commit(output)


def test_ingests_each_workbook_exactly_once(spark, data_dir, arriving, output):
    for batch in split_in_half(data_dir, schemas.DELIVERY_WORKBOOKS):
        land_file(arriving, schemas.DELIVERY_WORKBOOKS, batch)
        actual_df = live.stream_workbook_landing(spark, arriving, output)
        delete_last_commit(output)

    files_df = ingest.workbook_header_check(spark, data_dir).filter(
        "file_kind = 'delivery'"
    )
    expected_df = (
        files_df.join(
            ingest.ingest_delivery_workbooks(spark, data_dir), "file_id", "left"
        )
        .groupBy("file_id", F.col("status") == "ok")
        .agg(
            F.count("source_row"),
            F.sum("amount_idr"),
            F.sum("amount_usd"),
            F.min("delivery_ts"),
            F.max("delivery_ts"),
        )
        .fillna(0)
    )
    assert values(actual_df) == values(expected_df)
    rejected = values(files_df.filter("status != 'ok'"), "file_id status")
    assert (
        rejected
        and values(WorkbookLanding(spark, output).quarantine(), "file_id status")
        == rejected
    )


def test_folder_stream_processes_old_empty_and_same_named_workbooks_exactly_once(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    landing = WorkbookLanding(spark, output)
    content = build_workbook({"6.2.1": build_delivery_sheet([{"amount_idr": 5}])})
    for name, size, days in (
        ("a/export.xlsx", None, 0),
        ("a/empty one.xlsx", 0, 0),
        ("b/export.xlsx", None, 90),
    ):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content[:size])
        backdate(input_dir / name, days)
        run_available_now(landing.writer(stream_workbook_folder(spark, input_dir)))
        delete_last_commit(output)
    assert values(landing.file_totals(), "accepted line_count sales_idr") == [
        (False, 0, 0),
        (True, 1, 5),
        (True, 1, 5),
    ]
    assert values(landing.quarantine(), "file_name status") == [
        ("a/empty one.xlsx", "unreadable")
    ]


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (live.stream_uncovered_watchlist, schemas.DELIVERIES),
        (live.stream_snapshot_costing, schemas.DELIVERIES),
        (live.stream_invoice_costs, schemas.AP_INVOICES),
    ],
)
def test_rows_written_are_proportional_to_batch_size(
    spark, arriving, output, query, source
):
    rows_written = []
    for batch_size in (2_000, 20):
        write_table(
            arriving,
            source,
            [{"item_code": f"new {i}", "qty": 1} for i in range(batch_size)],
        )
        query(spark, arriving, output)
        rows_written.append(count_stored_rows(output) - sum(rows_written))
    assert 0 < rows_written[1] == rows_written[0] / 100
