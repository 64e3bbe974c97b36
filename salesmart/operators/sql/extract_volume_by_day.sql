SELECT 'erp_orders' AS extract, CAST(timezone('UTC', extracted_at) AS DATE) AS export_date,
    count(*)::BIGINT AS rows, count(DISTINCT sales_document)::BIGINT AS documents
FROM erp_orders GROUP BY 1, 2
UNION ALL
SELECT 'erp_fulfillment', CAST(timezone('UTC', extracted_at) AS DATE),
    count(*)::BIGINT, count(DISTINCT sales_document)::BIGINT
FROM erp_fulfillment GROUP BY 1, 2
