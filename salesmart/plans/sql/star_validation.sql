-- needs: star
SELECT "check", violations, violations = 0 AS passed FROM (
    SELECT 'dim_customer_key_unique' AS "check", (SELECT count(*) - count(DISTINCT customer_key) FROM dim_customer)::BIGINT AS violations
    UNION ALL SELECT 'dim_product_key_unique', (SELECT count(*) - count(DISTINCT product_key) FROM dim_product)::BIGINT
    UNION ALL SELECT 'dim_date_key_unique', (SELECT count(*) - count(DISTINCT date_key) FROM dim_date)::BIGINT
    UNION ALL SELECT 'dim_customer_grain_unique', ((SELECT count(*) FROM dim_customer) - (SELECT count(*) FROM (
        SELECT DISTINCT sold_to_customer, customer_name, customer_city, customer_country, customer_segment, customer_group,
               sales_organization, distribution_channel FROM dim_customer)))::BIGINT
    UNION ALL SELECT 'dim_product_grain_unique', ((SELECT count(*) FROM dim_product) - (SELECT count(*) FROM (
        SELECT DISTINCT material_id, material_description, product_category, brand, material_group, division FROM dim_product)))::BIGINT
    UNION ALL SELECT 'fact_orphan_customer_key', (SELECT count(*) FROM fact_sales
        WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customer))::BIGINT
    UNION ALL SELECT 'fact_orphan_product_key', (SELECT count(*) FROM fact_sales
        WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_product))::BIGINT
    UNION ALL SELECT 'fact_orphan_date_key', (SELECT count(*) FROM fact_sales
        WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date))::BIGINT
    UNION ALL SELECT 'fact_rows_vs_clean_lines', abs((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM clean_lines))::BIGINT
    UNION ALL SELECT 'fact_revenue_vs_clean_lines', (CASE WHEN abs((SELECT EXACT_SUM(amount) FROM fact_sales) - (SELECT EXACT_SUM(amount) FROM clean_lines))
        > 1e-9 * abs((SELECT EXACT_SUM(amount) FROM clean_lines)) THEN 1 ELSE 0 END)::BIGINT
    UNION ALL SELECT 'customer_master_conflicts', (SELECT count(*) FROM (
        SELECT sold_to_customer FROM customers_clean GROUP BY 1 HAVING count(*) >= 2))::BIGINT
    UNION ALL SELECT 'material_master_conflicts', (SELECT count(*) FROM (
        SELECT material_id FROM materials_clean GROUP BY 1 HAVING count(*) >= 2))::BIGINT
    UNION ALL SELECT 'empty_star_tables', ((CASE WHEN (SELECT count(*) FROM dim_customer) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM dim_product) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM dim_date) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM fact_sales) = 0 THEN 1 ELSE 0 END))::BIGINT
)
