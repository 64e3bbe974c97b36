-- needs: typed_orders
SELECT sales_document, sales_document_item, order_date, extracted_at, LAG_DAYS(order_date, extracted_at)::INTEGER AS lag_days
FROM typed_orders WHERE order_date IS NOT NULL AND LAG_DAYS(order_date, extracted_at) > 3
