-- needs: star
SELECT 'dim_customer' AS table_name, count(*)::BIGINT AS rows_written FROM dim_customer
UNION ALL SELECT 'dim_product', count(*)::BIGINT FROM dim_product
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM dim_date
UNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM fact_sales
