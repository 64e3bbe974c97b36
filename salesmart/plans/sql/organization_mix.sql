-- needs: sales_view
SELECT sales_organization, EXACT_SUM(amount) AS revenue FROM sales_view WHERE sales_organization IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, sales_organization
