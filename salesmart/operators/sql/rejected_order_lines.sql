-- needs: latest
SELECT DISTINCT sales_document, sales_document_item, extracted_at, reason FROM (
    SELECT *,
        CASE
            WHEN sales_document_item IS NULL THEN 'missing_item'
            WHEN order_date IS NULL THEN 'missing_order_date'
            WHEN sold_to_customer IS NULL THEN 'missing_customer'
            WHEN material_id IS NULL THEN 'missing_material'
            WHEN order_quantity IS NULL THEN 'missing_quantity'
            WHEN net_unit_price IS NULL THEN 'missing_price'
            WHEN NOT isfinite(order_quantity) OR order_quantity <= 0 THEN 'quantity_invalid'
            WHEN NOT isfinite(net_unit_price) OR net_unit_price < 0 THEN 'price_invalid'
            WHEN discount_pct < 0 OR discount_pct > 1 THEN 'discount_invalid'
        END AS reason
    FROM (
        SELECT * FROM typed_orders WHERE sales_document_item IS NULL
        UNION ALL
        SELECT * FROM order_lines_latest
    )
)
WHERE reason IS NOT NULL
