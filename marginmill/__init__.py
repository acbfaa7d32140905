"""Sales-margin reporting on Apache Spark."""

from marginmill.operators.costs import resolve_costs, resolve_monthly_costs
from marginmill.operators.lines import line_margins, pooled_margins
from marginmill.operators.summaries import (
    BRAND,
    CUSTOMER,
    ITEM,
    PRODUCT,
    margin_summaries,
    summarize,
    summary_table,
)
from marginmill.periods import Period
from marginmill.plans.close import close_months
from marginmill.plans.report import run_report, run_report_from_folders
from marginmill.plans.routine import MonthlyBooks, close_month_from_folders
from marginmill.plans.row_data import export_row_data_from_folders
from marginmill.schemas import SchemaError
from marginmill.session import start_session
from marginmill.sources.tables import Tables

__all__ = [
    "BRAND",
    "CUSTOMER",
    "ITEM",
    "PRODUCT",
    "MonthlyBooks",
    "Period",
    "SchemaError",
    "Tables",
    "close_month_from_folders",
    "close_months",
    "export_row_data_from_folders",
    "line_margins",
    "margin_summaries",
    "pooled_margins",
    "resolve_costs",
    "resolve_monthly_costs",
    "run_report",
    "run_report_from_folders",
    "start_session",
    "summarize",
    "summary_table",
]
