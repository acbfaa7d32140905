-- uses: currency_lines, ledger_costs, override_costs
SELECT report_month, currency, grouping(buyer) = 1 AS is_total, if(grouping(buyer) = 1, 'TOTAL', buyer) AS buyer,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       coalesce(sum(costed_sales), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS coverage
FROM (
    SELECT *, CASE WHEN unit_cost IS NOT NULL THEN sales END AS costed_sales, sales - unit_cost * qty AS margin
    FROM currency_lines
    LEFT JOIN (
        SELECT currency, trimmed_code, first(unit_cost ORDER BY source_row DESC NULLS LAST) AS unit_cost
        FROM (
            SELECT currency, trimmed_code, unit_cost, source_row FROM ledger_costs WHERE snapshot_month IS NULL
            UNION ALL
            SELECT currency, item_code, unit_cost, NULL FROM override_costs
        )
        GROUP BY ALL
    ) USING (currency, trimmed_code)
)
GROUP BY report_month, currency, ROLLUP (buyer)
