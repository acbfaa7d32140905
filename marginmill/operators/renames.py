"""Group item codes into families: sets of codes linked by renames that refer to the same item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.numbers import exact_sums
from marginmill.functions.text import trim_whitespace
from marginmill.operators.lines import margin_rate, margin_sums, pooled_margins
from marginmill.scale.graphs import connected_components
from marginmill.schemas import BASE_CURRENCY


def rename_links(renames: DataFrame) -> DataFrame:
    """Convert renames to graph edges between trimmed codes, dropping self-loops and null or empty endpoints."""
    edges = renames.select(
        trim_whitespace("old_code").alias("node"),
        trim_whitespace("new_code").alias("neighbour"),
    )
    return edges.filter("node != '' AND neighbour != '' AND node != neighbour")


def item_family_margins(
    deliveries: DataFrame,
    costs: DataFrame,
    renames: DataFrame,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Aggregate sales and margin per connected component of the rename graph, identified by its smallest code."""
    sums = [*exact_sums(line_count="bigint"), *margin_sums()]
    sales = pooled_margins(deliveries, costs, currencies=[currency]).groupBy(
        trim_whitespace("item_code").alias("node")
    )
    return (
        sales.agg(*sums)
        .filter("node IS NOT NULL")
        .join(connected_components(rename_links(renames)), "node", "full")
        .groupBy(F.coalesce("component", "node").alias("family"))
        .agg(
            F.min("node").alias("family_code"), F.count("*").alias("code_count"), *sums
        )
        .filter("line_count > 0")
        .drop("family")
        .select("*", margin_rate())
    )
