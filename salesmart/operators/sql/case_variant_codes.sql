SELECT column_name, folded, count(*)::BIGINT AS spellings, sum(n)::BIGINT AS rows FROM (
    SELECT column_name, raw, lower(STRIP(raw)) AS folded, count(*) AS n FROM (
        SELECT 'distribution_channel' AS column_name, distribution_channel AS raw FROM erp_orders
        UNION ALL SELECT 'sales_organization', sales_organization FROM erp_orders
        UNION ALL SELECT 'payment_terms', payment_terms FROM erp_orders
        UNION ALL SELECT 'customer_segment', customer_segment FROM erp_customers
    ) WHERE raw IS NOT NULL GROUP BY 1, 2
) WHERE folded <> '' GROUP BY 1, 2 HAVING count(*) >= 2
