"""Data quality validation of deliveries before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.operators.quality import rule_failures, with_failed_rules
from marginmill.schemas import DELIVERIES
from marginmill.storage.output import overwrite_table


def validate_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Write every line with its failed rules and return the failures per rule.

    Lines without a delivery timestamp cannot be reported and go to ``checked_deliveries/outcome=quarantine``; all
    others go to ``outcome=accepted``. A single write produces both partitions, so they always cover the full input.
    """
    DELIVERIES.check(deliveries)
    outcome = F.expr("if(delivery_ts IS NULL, 'quarantine', 'accepted')")
    checked_deliveries = with_failed_rules(deliveries).withColumn("outcome", outcome)
    return rule_failures(
        overwrite_table(checked_deliveries, output, "checked_deliveries", ["outcome"])
    )
