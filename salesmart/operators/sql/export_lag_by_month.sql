-- needs: typed_orders
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
    count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE LAG_DAYS(order_date, extracted_at) > 3)::BIGINT AS late_rows,
    max(LAG_DAYS(order_date, extracted_at))::INTEGER AS max_lag_days,
    avg(LAG_DAYS(order_date, extracted_at))::DOUBLE AS avg_lag_days
FROM typed_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
