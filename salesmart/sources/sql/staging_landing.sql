SELECT 'erp_customers' AS extract, count(*)::BIGINT AS rows_written FROM erp_customers
UNION ALL SELECT 'erp_materials', count(*)::BIGINT FROM erp_materials
UNION ALL SELECT 'erp_orders', count(*)::BIGINT FROM erp_orders
UNION ALL SELECT 'erp_fulfillment', count(*)::BIGINT FROM erp_fulfillment
