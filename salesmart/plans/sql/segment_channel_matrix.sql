-- needs: sales_view
SELECT customer_segment, distribution_channel, EXACT_SUM(amount) AS revenue, EXACT_SUM(profit) AS profit
FROM sales_view WHERE customer_segment IS NOT NULL AND distribution_channel IS NOT NULL GROUP BY 1, 2
