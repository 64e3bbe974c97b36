-- needs: clean_lines
SELECT shipping_condition,
    count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE requested_delivery_date < order_date)::BIGINT AS negative_lines,
    count(*) FILTER (WHERE requested_delivery_date IS NULL)::BIGINT AS missing_date_lines,
    (count(*) FILTER (WHERE requested_delivery_date < order_date))::DOUBLE / count(*) AS negative_share
FROM clean_lines WHERE shipping_condition IS NOT NULL GROUP BY 1
