-- needs: sales_view
SELECT customer_segment, EXACT_SUM(amount) AS revenue FROM sales_view WHERE customer_segment IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, customer_segment
