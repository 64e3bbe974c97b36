-- needs: sales_view
SELECT distribution_channel, EXACT_SUM(amount) AS revenue FROM sales_view WHERE distribution_channel IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, distribution_channel
