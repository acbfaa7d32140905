"""Input DataFrames shared by most queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from marginmill.operators.costs import resolve_costs, resolve_monthly_costs
from marginmill.operators.lines import line_margins, months_with_sales, pooled_margins
from marginmill.operators.totals import monthly_totals
from marginmill.schemas import CURRENCIES
from marginmill.sources.tables import Tables


class Inputs(Tables):
    """A data folder's source tables, plus the costs and margins derived from them."""

    @cached_property
    def costs(self) -> DataFrame:
        """Unit costs resolved from the current ledger and the overrides."""
        return resolve_costs(self.inventory_ledger, self.cost_overrides)

    @cached_property
    def monthly_costs(self) -> DataFrame:
        """Unit costs per month, resolved from that month's ledger snapshot and the overrides."""
        return resolve_monthly_costs(
            self.ledger_snapshots,
            self.cost_overrides,
            months_with_sales(self.deliveries),
        )

    def lines(self, currencies: Sequence[str] = CURRENCIES) -> DataFrame:
        """Return margins for every dated delivery line at current costs."""
        return line_margins(self.deliveries, self.costs, currencies=currencies)

    def pools(
        self, *dimensions: str, currencies: Sequence[str] = CURRENCIES
    ) -> DataFrame:
        """Return margins at current costs, aggregated by month, item and the given dimensions."""
        return pooled_margins(
            self.deliveries, self.costs, dimensions, currencies=currencies
        )

    def monthly_totals(self) -> DataFrame:
        return monthly_totals(self.pools())
