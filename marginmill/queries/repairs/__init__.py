"""Suggestions for filling in missing costs in the cost table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import renames, repairs
from marginmill.queries.inputs import Inputs
from marginmill.storage.scratch import checkpoint, new_scratch_path, stage


def override_proposal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of the proposed cost overrides on each month's IDR margin, coverage and outliers."""
    inputs = Inputs(spark, data_dir)
    costs = stage(inputs.costs)
    proposals = repairs.override_proposals(inputs.deliveries, costs, inputs.ap_invoices)
    return repairs.proposal_impact(inputs.deliveries, costs, proposals)


def similar_item_costs(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each uncovered item to a costed ledger item by description."""
    inputs = Inputs(spark, data_dir)
    return repairs.similar_item_costs(
        inputs.deliveries, inputs.costs, inputs.inventory_ledger, max_edits
    )


def renamed_item_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each renamed code without a cost, return the cost of the nearest costed code in the rename graph."""
    inputs = Inputs(spark, data_dir)
    return repairs.renamed_item_costs(inputs.costs, inputs.item_renames)


def item_family_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate IDR sales and margin per item across all its current and former codes."""
    inputs = Inputs(spark, data_dir)
    return renames.item_family_margins(
        inputs.deliveries, inputs.costs, inputs.item_renames
    )
