-- needs: sales_view
SELECT distribution_channel, EXACT_SUM(gross_amount) AS gross, EXACT_SUM(discount_amount) AS discount,
    CASE WHEN EXACT_SUM(gross_amount) = 0 THEN 0.0 ELSE EXACT_SUM(discount_amount) / EXACT_SUM(gross_amount) * 100 END AS discount_rate_pct
FROM sales_view WHERE distribution_channel IS NOT NULL GROUP BY 1
