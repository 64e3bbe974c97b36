-- needs: sales_view
SELECT payment_terms, EXACT_SUM(amount) AS revenue FROM sales_view WHERE payment_terms IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, payment_terms
