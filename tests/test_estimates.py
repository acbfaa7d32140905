"""Tests for results with no exact SQL equivalent: sketches are checked against exact values, models on holdout data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F
from pytest import approx

from marginmill import line_margins, pooled_margins, resolve_costs
from marginmill.models.anomalies import anomaly_scores
from marginmill.models.cost_estimates import estimate_missing_costs
from marginmill.models.forecast import forecast_brands
from marginmill.models.incidental_lines import classify_incidental_lines
from marginmill.operators.analysis import buyer_item_reach
from marginmill.queries import analysis, models
from marginmill.queries.catalog import cross_check_sql
from marginmill.queries.inputs import Inputs
from marginmill.schemas import AP_INVOICES, DELIVERIES, INVENTORY_LEDGER
from tests.support.comparison import run_sql
from tests.support.rows import make_records, table, values

APRIL, JUNE = date(2026, 4, 1), date(2026, 6, 1)


@pytest.fixture(scope="module")
def larger(data_root) -> str:
    return str(data_root / "sf0.1")


def select(data_dir, columns: str, query_name: str, clauses: str = "") -> list[tuple]:
    result = run_sql(
        f"SELECT {columns} FROM ({cross_check_sql(query_name)}) {clauses}", data_dir
    )
    return list(zip(*(column.to_pylist() for column in result.columns)))


class TestSketches:
    def test_distinct_counts_are_within_five_percent(self, spark, larger):
        columns = """brand, coalesce(strftime(report_month, '%Y-%m'), 'TOTAL'), count(*), count(DISTINCT buyer),
                    count(DISTINCT item_code), count(DISTINCT buyer || '|' || item_code)"""
        exact = select(
            larger,
            columns,
            "currency_lines",
            "WHERE currency = 'IDR' GROUP BY brand, ROLLUP (report_month)",
        )
        estimates = values(analysis.approx_buyer_item_reach(spark, larger))
        for estimated_row, exact_row in zip(estimates, sorted(exact), strict=True):
            assert estimated_row[:3] == exact_row[:3]
            assert estimated_row[3:] == approx(exact_row[3:], rel=0.05, abs=2)

    def test_distinct_counts_include_empty_strings_and_exclude_nulls(self, spark):
        lines = table(
            spark, DELIVERIES, make_records("buyer item_code", ("", None), (None, None))
        )
        assert (
            values(buyer_item_reach(lines), "buyer_count item_count pair_count")
            == [(1, 0, 0)] * 2
        )

    def test_quantiles_are_within_rank_error_tolerance(self, spark, larger):
        columns = "currency, coalesce(strftime(report_month, '%Y-%m'), 'TOTAL'), list(margin_rate ORDER BY margin_rate)"
        exact = select(
            larger,
            columns,
            "priced_lines",
            "WHERE margin_rate NOT NULL GROUP BY 1, ROLLUP (report_month)",
        )
        estimates = values(analysis.margin_rate_quantiles(spark, larger))
        for row, (*key, rates) in zip(estimates, sorted(exact), strict=True):
            assert row[:3] == (*key, len(rates))
            for quantile, estimate in zip(
                (0.01, 0.25, 0.5, 0.75, 0.99), row[3:], strict=True
            ):
                min_rank = max(math.floor((quantile - 0.002) * len(rates)), 1)
                max_rank = min(
                    math.ceil((quantile + 0.002) * len(rates)) + 1, len(rates)
                )
                assert (
                    rates[min_rank - 1] - 1e-12
                    <= estimate
                    <= rates[max_rank - 1] + 1e-12
                )


class TestCostEstimates:
    def test_outperforms_flat_markup_baseline_on_holdout(self, spark, larger):
        training_clauses = "WHERE currency = 'IDR' AND cost_source = 'unit' AND qty > 0 AND sales > 0 GROUP BY item_code"
        cost_ratios = select(
            larger,
            "max(unit_cost) / (sum(sales) / sum(qty))",
            "priced_lines",
            training_clauses,
        )
        baseline_ratio = median(ratio for (ratio,) in cost_ratios)
        estimates = models.missing_cost_estimates(spark, larger).collect()
        assert all(0 < row.estimated_cost < math.inf for row in estimates)

        holdout = [
            row
            for row in estimates
            if row.cost_source in ("ending", "beginning", "receipt")
        ]
        model_error = median(
            abs(row.estimated_cost / float(row.known_cost) - 1) for row in holdout
        )
        baseline_error = median(
            abs(row.average_price * baseline_ratio / float(row.known_cost) - 1)
            for row in holdout
        )
        assert len(holdout) >= 300 and model_error <= 0.8 * baseline_error

    def test_learns_rare_brand_markup_at_high_cardinality(self, spark):
        items = [(f"item {i}", f"brand {i // 2}", 80) for i in range(4_200)]
        items += [(f"cheap {i}", f"rare {i}", 40) for i in range(100)]
        ledger = [
            {"item_code": code, "unit_cost": str(cost)} for code, _, cost in items
        ]
        delivery_rows = [
            (code, brand, 1, 100)
            for code, brand, _ in [*items, ("new", "rare 7", None)]
        ]
        lines = table(
            spark,
            DELIVERIES,
            make_records("item_code brand qty amount_idr", *delivery_rows),
        )
        [estimate] = estimate_missing_costs(
            lines, resolve_costs(table(spark, INVENTORY_LEDGER, ledger))
        ).collect()
        assert 40 < estimate.estimated_cost < 62

    @pytest.mark.parametrize(
        ("unit_cost", "expected"), [("80", approx(40)), (None, None)]
    )
    def test_estimates_from_one_known_cost_and_returns_null_without_any(
        self, spark, unit_cost, expected
    ):
        costs = resolve_costs(
            table(
                spark,
                INVENTORY_LEDGER,
                [{"item_code": "known", "unit_cost": unit_cost}],
            )
        )
        lines = make_records(
            "item_code brand type2 qty amount_idr",
            ("known", "b", "t", 1, 100),
            ("new", "c", None, 2, 100),
        )
        estimates = estimate_missing_costs(
            table(spark, DELIVERIES, lines), costs
        ).filter("item_code = 'new'")
        assert values(estimates, "cost_source average_price estimated_cost") == [
            ("none", 50, expected)
        ]


class TestIncidentalLines:
    @pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
    def test_meets_minimum_f1_on_holdout(self, spark, data_root, scale, least_f1):
        scored = models.incidental_line_classifier(spark, data_root / scale)
        invoices = Inputs(spark, data_root / scale).ap_invoices
        holdout = invoices.filter(F.col("invoice_date") >= APRIL).join(
            scored, "line_id"
        )
        outcomes = values(
            holdout.filter("is_incidental IS NOT NULL"),
            "is_incidental predicted_incidental in_training",
        )
        assert not any(in_training for *_, in_training in outcomes)
        true_positives = sum(label and predicted for label, predicted, _ in outcomes)
        assert (
            2
            * true_positives
            / sum(label + predicted for label, predicted, _ in outcomes)
            >= least_f1
        )

    def test_holdout_labels_do_not_leak_into_training(self, spark, data_dir):
        invoices = Inputs(spark, data_dir).ap_invoices
        scrambled_label = F.expr(
            f"if(invoice_date < '{APRIL}', is_incidental, line_id % 2 = 0)"
        )
        relabelled = invoices.withColumn("is_incidental", scrambled_label)
        assert values(classify_incidental_lines(relabelled, APRIL)) == values(
            classify_incidental_lines(invoices, APRIL)
        )

    def test_learns_rare_memo_token_in_large_vocabulary(self, spark):
        memos = [(f"goods{i % 600}", False) for i in range(3_000)] + [
            ("demurrage", True)
        ] * 4
        memos += [("demurrage", None), ("unheard", None)]
        common_fields = {
            "invoice_date": "2026-01-01",
            "item_code": "A",
            "qty": 1,
            "unit_price": 100,
        }
        lines = table(
            spark,
            AP_INVOICES,
            [row | common_fields for row in make_records("memo is_incidental", *memos)],
        )
        *_, (_, rare_score), (_, unseen_score) = values(
            classify_incidental_lines(lines, APRIL), "line_id score"
        )
        assert rare_score > 20 * unseen_score

    @pytest.mark.parametrize("labels", [(None, None), (False, False), (True, False)])
    def test_scores_every_purchase_with_few_or_no_labels(self, spark, labels):
        labelled = [
            {"invoice_date": "2026-01-01", "item_code": "A", "is_incidental": label}
            for label in labels
        ]
        lines = [
            row | {"qty": 1, "unit_price": price}
            for row, price in zip([*labelled, {}, {}], (15, 100, 7, 0))
        ]
        scores = dict(
            values(
                classify_incidental_lines(table(spark, AP_INVOICES, lines), APRIL),
                "line_id score",
            )
        )
        assert list(scores) == [1, 2, 3] and all(
            0 <= score <= 1 for score in scores.values()
        )


class TestForecast:

    def test_target_month_does_not_leak_into_forecast(self, spark, example):
        history = [(f"2026-0{month}-09", "steady", 100) for month in range(1, 6)]
        rows = make_records(
            "delivery_ts brand amount_idr",
            *history,
            ("2026-06-01", "steady", 7),
            ("2026-06-01", "new", 7),
        )
        margins = pooled_margins(
            table(spark, DELIVERIES, rows), example.costs, ["brand"], currencies=["IDR"]
        )
        forecasts = values(
            forecast_brands(margins, JUNE), "brand forecast_sales actual_sales"
        )
        assert forecasts == [("steady", approx(100), 7)]


def test_detects_injected_price_and_cost_anomalies_below_fixed_threshold(spark):
    rng = random.Random(5)
    discounts = {"plain": 1.0, "favoured": 0.9, None: 1.0}
    lines = [
        {
            "item_code": f"item {item}",
            "buyer": buyer,
            "qty": 1,
            "amount_idr": round(rng.gauss(125 * factor, 1), 2),
        }
        for item in range(30)
        for buyer, factor in list(discounts.items()) * 4
    ]
    lines[0]["amount_idr"] = 105
    ledger = [
        {"item_code": f"item {item}", "unit_cost": "70" if item == 9 else "100"}
        for item in range(30)
    ]
    costs = resolve_costs(table(spark, INVENTORY_LEDGER, ledger))
    scored = anomaly_scores(
        line_margins(table(spark, DELIVERIES, lines), costs, currencies=["IDR"])
    ).collect()

    assert len(scored) == len(lines) and not any(row.above_half for row in scored)
    assert [row.delivery_no for row in scored if row.suspect == "price"] == [1]
    assert [row.item_code for row in scored if row.suspect == "cost"] == ["item 9"] * 12


def test_flags_extreme_and_rare_item_cost_errors_as_cost_anomalies(spark):
    rng = random.Random(7)
    item_specs = {f"item {i}": (12, "100") for i in range(30)}
    item_specs |= {"hundredfold": (12, "10000"), "rare": (2, "70")}
    item_specs |= {"rare but right": (2, "100"), "rare and slipped": (2, "100")}
    lines = [
        {"item_code": code, "qty": 1, "amount_idr": round(rng.gauss(125, 2), 2)}
        for code, (line_count, _) in item_specs.items()
        for _ in range(line_count)
    ]
    lines[-1]["amount_idr"] = 1250
    ledger = [
        {"item_code": code, "unit_cost": cost} for code, (_, cost) in item_specs.items()
    ]
    costs = resolve_costs(table(spark, INVENTORY_LEDGER, ledger))
    scored = anomaly_scores(
        line_margins(table(spark, DELIVERIES, lines), costs, currencies=["IDR"])
    ).collect()

    anomaly_counts = Counter(
        (row.item_code, row.suspect) for row in scored if row.suspect
    )
    assert anomaly_counts == {
        ("hundredfold", "cost"): 12,
        ("rare", "cost"): 2,
        ("rare and slipped", "price"): 1,
    }
    assert all(
        row.expected_rate == approx(-79, rel=0.03)
        for row in scored
        if row.item_code == "hundredfold"
    )
