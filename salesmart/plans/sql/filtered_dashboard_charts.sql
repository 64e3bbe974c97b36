-- needs: sales_view
SELECT report, row_number() OVER (PARTITION BY report ORDER BY place, label, brand)::BIGINT AS position, label, brand, value, avg_shipping_days
FROM (
    WITH selected AS (
        SELECT * FROM sales_view
        WHERE year IN (2024) AND customer_segment IN ('Key Account', 'Public Sector') AND distribution_channel IN ('Web Shop', 'Field Sales')
    )
    SELECT 'metric_breakdown' AS report, product_category AS label, NULL::VARCHAR AS brand, EXACT_SUM(amount) AS value, NULL::DOUBLE AS avg_shipping_days,
        -EXACT_SUM(amount) AS place FROM selected WHERE product_category IS NOT NULL GROUP BY product_category
    UNION ALL
    SELECT 'top_materials' AS report, material_description AS label, brand AS brand, EXACT_SUM(amount) AS value, NULL::DOUBLE AS avg_shipping_days,
        -EXACT_SUM(amount) AS place FROM selected WHERE material_description IS NOT NULL AND brand IS NOT NULL GROUP BY material_description, brand
    UNION ALL
    SELECT 'monthly_revenue' AS report, substr(month_name, 1, 3) || ' ' || CAST(year AS VARCHAR) AS label, NULL::VARCHAR AS brand, EXACT_SUM(amount) AS value, NULL::DOUBLE AS avg_shipping_days,
        year * 12 + month AS place FROM selected WHERE year IS NOT NULL GROUP BY year, month, month_name
    UNION ALL
    SELECT 'monthly_profit' AS report, substr(month_name, 1, 3) || ' ' || CAST(year AS VARCHAR) AS label, NULL::VARCHAR AS brand, EXACT_SUM(profit) AS value, NULL::DOUBLE AS avg_shipping_days,
        year * 12 + month AS place FROM selected WHERE year IS NOT NULL GROUP BY year, month, month_name
    UNION ALL
    SELECT 'segment_mix' AS report, customer_segment AS label, NULL::VARCHAR AS brand, EXACT_SUM(amount) AS value, NULL::DOUBLE AS avg_shipping_days,
        -EXACT_SUM(amount) AS place FROM selected WHERE customer_segment IS NOT NULL GROUP BY customer_segment
    UNION ALL
    SELECT 'channel_mix' AS report, distribution_channel AS label, NULL::VARCHAR AS brand, EXACT_SUM(amount) AS value, NULL::DOUBLE AS avg_shipping_days,
        -EXACT_SUM(amount) AS place FROM selected WHERE distribution_channel IS NOT NULL GROUP BY distribution_channel
    UNION ALL
    SELECT 'organization_mix' AS report, sales_organization AS label, NULL::VARCHAR AS brand, EXACT_SUM(amount) AS value, NULL::DOUBLE AS avg_shipping_days,
        -EXACT_SUM(amount) AS place FROM selected WHERE sales_organization IS NOT NULL GROUP BY sales_organization
    UNION ALL
    SELECT 'payment_terms_mix' AS report, payment_terms AS label, NULL::VARCHAR AS brand, EXACT_SUM(amount) AS value, NULL::DOUBLE AS avg_shipping_days,
        -EXACT_SUM(amount) AS place FROM selected WHERE payment_terms IS NOT NULL GROUP BY payment_terms
    UNION ALL
    SELECT 'shipping_performance' AS report, shipping_mode AS label, NULL::VARCHAR AS brand, EXACT_SUM(amount) AS value, round_even(avg(shipping_days)::DOUBLE * 10, 0) / 10 AS avg_shipping_days,
        -EXACT_SUM(amount) AS place FROM selected WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
)
QUALIFY report NOT IN ('metric_breakdown', 'top_materials') OR position <= 10
