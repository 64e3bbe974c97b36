-- needs: sales_view
SELECT product_category, EXACT_SUM(amount) AS revenue, EXACT_SUM(profit) AS profit,
    CASE WHEN EXACT_SUM(amount) = 0 THEN 0.0 ELSE EXACT_SUM(profit) / EXACT_SUM(amount) * 100 END AS margin_pct
FROM sales_view WHERE product_category IS NOT NULL GROUP BY 1
