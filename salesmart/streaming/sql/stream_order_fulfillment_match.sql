SELECT o.sales_document, o.sales_document_item, o.extracted_at AS order_extracted_at,
    f.extracted_at AS fulfillment_extracted_at, f.plant, f.shipping_condition
FROM erp_orders o
LEFT JOIN erp_fulfillment f
    ON o.sales_document = f.sales_document AND o.sales_document_item = f.sales_document_item
   AND f.extracted_at >= o.extracted_at - INTERVAL 1 HOUR
   AND f.extracted_at <= o.extracted_at + INTERVAL 30 DAYS
