SELECT
    order_quarter, country_code, region, tax_rate_pct, count(*) AS order_count,
    sum(taxable)::DECIMAL(18, 2) AS taxable_amount,
    sum(tax_amount)::DECIMAL(18, 2) AS tax_charged,
    sum(expected)::DECIMAL(18, 2) AS tax_expected,
    count(*) FILTER (abs(tax_amount - expected) > 0.01) AS mismatched_orders
FROM (
    SELECT *, subtotal - discount_amount AS taxable, round(taxable::DECIMAL(28, 2) * tax_rate_pct * 0.01, 2) AS expected
    FROM completed_orders
    LEFT JOIN (SELECT * FROM country_codes LEFT JOIN tax_rates USING (country_code)) USING (country_code)
)
GROUP BY ALL
