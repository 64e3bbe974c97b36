-- needs: sales_view
SELECT year, month, product_category, EXACT_SUM(amount) AS amount FROM sales_view
WHERE year IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2, 3 ORDER BY year, month, amount DESC
