"""Costing from purchase invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import invoices
from marginmill.sources.tables import Tables


def latest_invoice_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price from each item's latest invoice line."""
    return invoices.latest_invoice_cost(Tables(spark, data_dir).ap_invoices)


def weighted_invoice_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity-weighted average purchase price per item."""
    return invoices.weighted_invoice_cost(Tables(spark, data_dir).ap_invoices)


def invoice_defects_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancellations, zero-value lines and abnormally low-priced lines per item."""
    return invoices.invoice_defects_by_item(Tables(spark, data_dir).ap_invoices)


def invoice_cancellation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invoice cancellation line to the purchase it reverses."""
    return invoices.cancellation_pairs(Tables(spark, data_dir).ap_invoices)


def net_invoice_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted purchase price per item, excluding cancelled purchases and incidental charges."""
    return invoices.net_invoice_cost(Tables(spark, data_dir).ap_invoices)


def invoice_cost_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDR margin per month and item, using the purchase price as of each delivery date."""
    tables = Tables(spark, data_dir)
    return invoices.margin_at_purchase_price(tables.deliveries, tables.ap_invoices)


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end stock and moving-average cost per item from purchases and deliveries."""
    tables = Tables(spark, data_dir)
    return invoices.moving_average_cost(tables.ap_invoices, tables.deliveries)
