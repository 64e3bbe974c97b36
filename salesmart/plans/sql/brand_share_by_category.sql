-- needs: sales_view
SELECT product_category, brand, revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY product_category) = 0 THEN 0.0
         ELSE revenue / sum(revenue) OVER (PARTITION BY product_category) * 100 END AS share_pct
FROM (SELECT product_category, brand, EXACT_SUM(amount) AS revenue FROM sales_view
      WHERE product_category IS NOT NULL AND brand IS NOT NULL GROUP BY 1, 2)
