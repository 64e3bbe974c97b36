-- needs: sales_view
SELECT product_category, EXACT_SUM(amount) AS amount FROM sales_view WHERE product_category IS NOT NULL
GROUP BY 1 ORDER BY amount DESC, product_category LIMIT 10
