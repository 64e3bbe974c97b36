-- needs: sales_view
SELECT EXACT_SUM(amount) AS total_revenue, EXACT_SUM(profit) AS total_profit, EXACT_SUM(discount_amount) AS total_discount,
    count(DISTINCT sales_id)::BIGINT AS sales_documents,
    CASE WHEN EXACT_SUM(amount) = 0 THEN 0.0 ELSE EXACT_SUM(profit) / EXACT_SUM(amount) * 100 END AS profit_margin_pct,
    avg(shipping_days)::DOUBLE AS avg_shipping_days
FROM sales_view
