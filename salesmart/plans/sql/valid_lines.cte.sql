-- needs: latest
-- Typed order rows that pass the cleaning rules, with amount and profit; superseded versions included.
valid_rows AS (
    SELECT *,
        (order_quantity * net_unit_price) - (order_quantity * net_unit_price) * discount_pct AS amount,
        order_quantity * (round_even(net_unit_price * CAST(0.58 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE)) AS cost_amount
    FROM typed_orders
    WHERE sales_document_item IS NOT NULL AND order_date IS NOT NULL AND sold_to_customer IS NOT NULL AND material_id IS NOT NULL
      AND isfinite(order_quantity) AND isfinite(net_unit_price)
      AND order_quantity > 0 AND net_unit_price >= 0 AND discount_pct >= 0 AND discount_pct <= 1
)
