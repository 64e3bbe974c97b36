-- needs: sales_view
SELECT shipping_mode, round_even(avg(shipping_days)::DOUBLE * 10, 0) / 10 AS avg_shipping_days, EXACT_SUM(amount) AS revenue
FROM sales_view WHERE shipping_mode IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, shipping_mode
