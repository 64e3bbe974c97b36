-- needs: staged_lines
-- Lines passing the cleaning rules, with measures; clean_lines_keep keeps missing customer or material ids.
clean_base AS (
    SELECT DISTINCT * FROM staged_lines
    WHERE sales_document IS NOT NULL AND sales_document_item IS NOT NULL AND order_date IS NOT NULL
      AND order_quantity IS NOT NULL AND net_unit_price IS NOT NULL
      AND isfinite(order_quantity) AND isfinite(net_unit_price)
      AND order_quantity > 0 AND net_unit_price >= 0 AND discount_pct >= 0 AND discount_pct <= 1
),
clean_measured AS (
    SELECT *,
        (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INTEGER AS date_key,
        order_quantity * net_unit_price AS gross_amount,
        (order_quantity * net_unit_price) * discount_pct AS discount_amount,
        (order_quantity * net_unit_price) - (order_quantity * net_unit_price) * discount_pct AS amount,
        round_even(net_unit_price * CAST(0.58 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS unit_cost,
        (requested_delivery_date - order_date) AS raw_days
    FROM clean_base
),
clean_all AS (
    SELECT * EXCLUDE (raw_days),
        order_quantity * unit_cost AS cost_amount,
        amount - order_quantity * unit_cost AS profit,
        CAST(CASE WHEN raw_days < 0 THEN 0 ELSE raw_days END AS INTEGER) AS shipping_days
    FROM clean_measured
),
clean_lines AS (
    SELECT * FROM clean_all WHERE sold_to_customer IS NOT NULL AND material_id IS NOT NULL
),
clean_lines_keep AS (
    SELECT * FROM clean_all
)
