"""Tests for total and per-task shuffle volume when the cost table is too large to broadcast."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marginmill import line_margins, schemas
from marginmill.operators.analysis import margin_cube
from marginmill.operators.lines import margin_rate, margin_sums
from marginmill.plans.report import MonthScope, write_lines
from marginmill.queries import analysis, margins, reports
from marginmill.queries.inputs import Inputs
from marginmill.storage.scratch import stage
from tests.support.events import shuffled_rows
from tests.support.rows import values
from tests.support.sessions import large_scale_session

LINES = 24_000


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a Spark session that limits each task to at most 1/16 of the delivery lines."""
    session = large_scale_session(spark)
    num_tasks = 2 * max(spark.sparkContext.defaultParallelism, 8)
    session.conf.set("spark.sql.files.maxPartitionBytes", LINES * 512 // num_tasks)
    return session


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory) -> str:
    """Write synthetic input tables and return their directory.

    Deliveries span April to June, with one line each in March and July. The data is skewed: one item accounts for
    a third of the lines.
    """
    data_dir = tmp_path_factory.mktemp("books")

    def write(schema: schemas.TableSchema, num_rows: int, **exprs: str) -> None:
        columns = (
            F.expr(exprs.get(name, "null")).cast(dtype).alias(name)
            for name, dtype in schema.columns.items()
        )
        spark.range(0, num_rows, 1, 2).select(*columns).write.parquet(
            f"{data_dir}/{schema.name}.parquet"
        )

    date_expr = f"make_date(2026, CASE id WHEN 0 THEN 3 WHEN 1 THEN 7 ELSE 4 + int(id * 3 / {LINES}) END, 9)"
    write(
        schemas.DELIVERIES,
        LINES,
        delivery_no="id",
        line_no="1",
        delivery_ts=date_expr,
        posted_ts=date_expr,
        buyer="id % 7",
        item_code="CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 101 END",
        qty="1 + id % 4",
        amount_idr="id % 997",
        amount_usd="nullif(id % 89, 0)",
        **dict.fromkeys(["brand", "description", "type2", "type3"], "id % 2"),
    )
    cost_exprs = {
        "source_row": "id",
        "currency": "if(id % 2 = 0, 'IDR', 'USD')",
        "item_code": "id % 180 div 2",
    }
    write(schemas.INVENTORY_LEDGER, 180, unit_cost="id + 1", **cost_exprs)
    month_expr = "make_date(2026, 4 + int(id / 180), 1)"
    write(
        schemas.LEDGER_SNAPSHOTS,
        720,
        unit_cost="id + 1",
        snapshot_month=month_expr,
        **cost_exprs,
    )
    return str(data_dir)


@pytest.mark.parametrize("costs", ["costs", "monthly_costs"])
def test_write_lines_joins_costs_and_partitions_by_month_in_one_shuffle(
    spark, small_tasks, books, tmp_path, costs
):
    inputs = Inputs(small_tasks, books)
    broadcast_inputs = Inputs(spark, books)
    costs_df = stage(getattr(inputs, costs))
    with shuffled_rows(small_tasks, tmp_path) as shuffle_metrics:
        written_df = write_lines(
            inputs.deliveries, costs_df, f"{tmp_path}/output", MonthScope()
        )
    assert values(written_df.drop("run_no")) == values(
        line_margins(broadcast_inputs.deliveries, getattr(broadcast_inputs, costs))
    )
    assert (
        shuffle_metrics["total"] < 1.2 * LINES and shuffle_metrics["most"] < LINES / 6
    )
    writer_task_ids = [
        Path(file).name.split("-")[1]
        for file in written_df.inputFiles()
        if "currency=IDR" in file
    ]
    assert len(writer_task_ids) == len(set(writer_task_ids)) + 2


def test_margin_cube_shuffles_each_cell_once_for_idr_and_usd_and_preserves_other_currencies(
    spark, tmp_path
):
    num_cells = 6_000
    session = large_scale_session(spark)
    session.conf.unset("spark.sql.files.openCostInBytes")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    priced_df = session.range(0, num_cells, 1, 2).selectExpr(
        "explode(if(id % 100 = 0, array('USD', 'EUR', null), array('IDR', 'USD'))) AS currency",
        "make_date(2026, 1 + int(id % 2), 1) AS report_month",
        "string(id % 3) AS brand",
        "string(nullif(id % 5, 0)) AS type3",
        "string(nullif(id % 499, 0)) AS buyer",
        "cast(id AS decimal(24,4)) AS sales",
        "if(currency = 'IDR', null, sales) AS costed_sales",
        "cast(costed_sales / 7 AS decimal(38,9)) AS margin",
    )
    with shuffled_rows(session, tmp_path) as shuffle_metrics:
        cube_df = stage(margin_cube(priced_df))
    expected_df = (
        priced_df.cube("currency", "report_month", "brand", "type3", "buyer")
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.count("*").alias("line_count"),
            *margin_sums(),
        )
        .filter("rolled_up < 16")
        .select(*cube_df.columns[:-1], margin_rate())
    )
    assert values(cube_df) == values(expected_df)
    assert (
        shuffle_metrics["total"] < 2.5 * num_cells
        and shuffle_metrics["most"] < num_cells / 4
    )


def test_month_rerun_shuffles_each_line_once_per_run(small_tasks, books, tmp_path):
    with shuffled_rows(small_tasks, tmp_path) as shuffle_metrics:
        brand_rows = reports.month_rerun(small_tasks, books).collect()
    assert {(row.report_month.month, row.run_no) for row in brand_rows} == {
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 2),
    }
    assert shuffle_metrics["total"] < 1.5 * (LINES + LINES / 3)


def test_monthly_margin_report_shuffles_each_line_once(small_tasks, books, tmp_path):
    with shuffled_rows(small_tasks, tmp_path) as shuffle_metrics:
        summaries_df = reports.monthly_margin_report(small_tasks, books)
    totals = summaries_df.filter(
        "is_total AND summary_name = 'brand' AND currency = 'IDR'"
    ).collect()
    assert sum(row.sales for row in totals) == sum(
        row_id % 997 for row_id in range(LINES)
    )
    assert shuffle_metrics["total"] < 1.5 * LINES


def test_month_end_close_shuffles_each_line_once(small_tasks, books, tmp_path):
    with shuffled_rows(small_tasks, tmp_path) as shuffle_metrics:
        close_rows = reports.month_end_close(
            small_tasks, books, first_run_through="2026-04"
        ).collect()
    assert sum(row.line_count for row in close_rows) == 2 * LINES
    assert shuffle_metrics["total"] < 1.5 * LINES


def test_margin_by_customer_scales_task_count_with_input_size(
    spark, small_tasks, books, tmp_path
):
    with shuffled_rows(small_tasks, tmp_path) as shuffle_metrics:
        actual = values(margins.margin_by_customer(small_tasks, books))
    assert actual == values(margins.margin_by_customer(spark, books))
    assert shuffle_metrics["most"] < LINES / 6


def test_top_loss_makers_scales_task_count_with_input_size(
    spark, small_tasks, books, tmp_path
):
    with shuffled_rows(small_tasks, tmp_path) as shuffle_metrics:
        actual = values(analysis.top_loss_makers(small_tasks, books))
    assert actual and actual == values(analysis.top_loss_makers(spark, books))
    assert shuffle_metrics["most"] < LINES / 6
