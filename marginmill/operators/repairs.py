"""Suggest values for missing costs from recent purchases, fuzzy description matches or renamed item codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.numbers import exact_sum
from marginmill.functions.text import trim_whitespace
from marginmill.operators.costs import cost_waterfall, last_costed_row
from marginmill.operators.invoices import classify_invoice_lines
from marginmill.operators.reconciliation import compare_cost_sources
from marginmill.operators.renames import rename_links
from marginmill.operators.uncovered import audited_sales
from marginmill.scale.edit_distance import find_closest_matches
from marginmill.scale.graphs import nearest_sources
from marginmill.scale.joins import lookup_join
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    BASE_CURRENCY,
    CURRENCIES,
    require_columns,
)
from marginmill.storage.scratch import stage


def override_proposals(
    deliveries: DataFrame, costs: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each uncovered code's latest purchase price, excluding cancellations, zeros and incidental charges."""
    uncovered = stage(
        audited_sales(deliveries, costs, labels=())
        .filter("is_uncovered AND trimmed_code IS NOT NULL")
        .groupBy(F.col("trimmed_code").alias("item_code"))
        .agg(exact_sum("sales", AMOUNT_SUM_TYPE).alias("uncovered_idr"))
    )
    latest_purchases = (
        classify_invoice_lines(
            lookup_join(invoices, uncovered, ["item_code"]).filter(
                "uncovered_idr IS NOT NULL"
            )
        )
        .filter("kind = 'normal'")
        .groupBy("item_code")
        .agg(F.max("latest").alias("latest"))
    )
    return uncovered.join(latest_purchases, "item_code", "left").selectExpr(
        "item_code",
        "uncovered_idr",
        "latest.unit_price AS price_idr",
        "latest.line_id",
        "latest.invoice_date",
    )


def proposal_impact(
    deliveries: DataFrame, costs: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Compare monthly margin, coverage and outlier counts with and without the proposed overrides."""
    current = costs.filter(F.col("currency") == BASE_CURRENCY).select(
        "item_code", "unit_cost"
    )
    proposed = stage(
        proposals.filter("price_idr IS NOT NULL").selectExpr(
            "item_code", "price_idr AS unit_cost"
        )
    )
    return compare_cost_sources(
        deliveries,
        {"current": current, "with_proposals": current.unionByName(proposed)},
    )


def similar_item_costs(
    deliveries: DataFrame,
    costs: DataFrame,
    ledger: DataFrame,
    max_edits: int = 2,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Match each uncovered code and description to the closest costed ledger row by description edit distance.

    Ties resolve to the later ledger row. Items with no match within ``max_edits`` have null match columns.
    """
    require_columns(ledger, ["description"], "inventory_ledger")
    description = trim_whitespace("description").alias("description")
    uncovered = stage(
        audited_sales(deliveries, costs, currency=currency, labels=["description"])
        .filter("is_uncovered")
        .select(F.col("trimmed_code").alias("item_code"), description)
        .dropna()
        .distinct()
    )
    candidates = (
        cost_waterfall(
            ledger.filter(F.col("currency") == currency).filter("item_code IS NOT NULL")
        )
        .groupBy(description.alias("text"))
        .agg(last_costed_row("source_row", "item_code").alias("entry"))
        .filter("entry IS NOT NULL AND text != ''")
    )
    matches = find_closest_matches(
        uncovered.selectExpr("description AS text").filter("text != ''"),
        candidates,
        max_edits,
    )
    return lookup_join(
        uncovered, matches.withColumnRenamed("probe", "description"), ["description"]
    ).selectExpr(
        "item_code",
        "description",
        "entry.item_code AS match_code",
        "edit_count",
        "entry.unit_cost",
    )


def renamed_item_costs(
    costs: DataFrame, renames: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """For each renamed code without a cost, return the cost of the nearest costed code in the rename graph."""
    # Cost availability differs by currency, so nodes are keyed by (currency, item_code).
    edges = (
        rename_links(renames)
        .withColumn("currency", F.explode(F.lit(list(currencies))))
        .selectExpr(
            *(
                f"struct(currency, {endpoint} AS item_code) AS {endpoint}"
                for endpoint in ("node", "neighbour")
            )
        )
    )
    source_costs = stage(
        costs.selectExpr("struct(currency, item_code) AS source", "unit_cost")
    )
    nearest = nearest_sources(edges, source_costs.selectExpr("source AS node")).filter(
        "hops IS NULL OR hops > 0"
    )
    return lookup_join(nearest, source_costs, ["source"]).selectExpr(
        "node.*", "source.item_code AS donor_code", "int(hops) AS hops", "unit_cost"
    )
