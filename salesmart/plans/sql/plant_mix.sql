-- needs: sales_view
SELECT plant, EXACT_SUM(amount) AS revenue FROM sales_view WHERE plant IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, plant
