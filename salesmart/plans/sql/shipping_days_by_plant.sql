-- needs: sales_view
SELECT plant, shipping_mode, count(*)::BIGINT AS lines, avg(shipping_days)::DOUBLE AS avg_shipping_days, EXACT_SUM(amount) AS revenue
FROM sales_view WHERE plant IS NOT NULL AND shipping_mode IS NOT NULL GROUP BY 1, 2
