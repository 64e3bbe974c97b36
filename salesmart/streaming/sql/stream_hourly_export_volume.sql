SELECT date_trunc('hour', timezone('UTC', extracted_at)) AS window_start, count(*)::BIGINT AS rows,
    count(DISTINCT sales_document)::BIGINT AS documents
FROM erp_orders GROUP BY 1
