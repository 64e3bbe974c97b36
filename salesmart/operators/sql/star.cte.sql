-- needs: clean_lines
-- The star: dense keys in member order (NULLs first, code-point order), one fact row per clean line.
dim_customer AS (
    SELECT row_number() OVER (ORDER BY
            sold_to_customer ASC NULLS FIRST, customer_name ASC NULLS FIRST, customer_city ASC NULLS FIRST,
            customer_country ASC NULLS FIRST, customer_segment ASC NULLS FIRST, customer_group ASC NULLS FIRST,
            sales_organization ASC NULLS FIRST, distribution_channel ASC NULLS FIRST)::BIGINT AS customer_key,
        *
    FROM (SELECT DISTINCT sold_to_customer, customer_name, customer_city, customer_country, customer_segment,
                 customer_group, sales_organization, distribution_channel FROM clean_lines)
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY
            material_id ASC NULLS FIRST, material_description ASC NULLS FIRST, product_category ASC NULLS FIRST,
            brand ASC NULLS FIRST, material_group ASC NULLS FIRST, division ASC NULLS FIRST)::BIGINT AS product_key,
        *
    FROM (SELECT DISTINCT material_id, material_description, product_category, brand, material_group, division FROM clean_lines)
),
dim_date AS (
    SELECT
        (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key,
        d AS full_date,
        year(d)::INTEGER AS year,
        quarter(d)::INTEGER AS quarter,
        month(d)::INTEGER AS month,
        monthname(d) AS month_name,
        day(d)::INTEGER AS day,
        dayname(d) AS day_name,
        weekofyear(d)::INTEGER AS week_of_year
    FROM (SELECT DISTINCT order_date AS d FROM clean_lines WHERE order_date IS NOT NULL)
),
fact_sales AS (
    SELECT
        l.sales_document AS sales_id, l.sales_document_item, c.customer_key, p.product_key, l.date_key,
        l.company_code, l.sales_organization, l.distribution_channel, l.plant, l.storage_location,
        l.shipping_condition AS shipping_mode, l.order_priority, l.payment_terms, l.incoterms,
        l.order_quantity AS quantity, l.net_unit_price AS unit_price, l.discount_pct, l.gross_amount,
        l.discount_amount, l.amount, l.cost_amount, l.profit, l.shipping_days
    FROM clean_lines l
    LEFT JOIN dim_customer c
        ON l.sold_to_customer IS NOT DISTINCT FROM c.sold_to_customer
       AND l.customer_name IS NOT DISTINCT FROM c.customer_name
       AND l.customer_city IS NOT DISTINCT FROM c.customer_city
       AND l.customer_country IS NOT DISTINCT FROM c.customer_country
       AND l.customer_segment IS NOT DISTINCT FROM c.customer_segment
       AND l.customer_group IS NOT DISTINCT FROM c.customer_group
       AND l.sales_organization IS NOT DISTINCT FROM c.sales_organization
       AND l.distribution_channel IS NOT DISTINCT FROM c.distribution_channel
    LEFT JOIN dim_product p
        ON l.material_id IS NOT DISTINCT FROM p.material_id
       AND l.material_description IS NOT DISTINCT FROM p.material_description
       AND l.product_category IS NOT DISTINCT FROM p.product_category
       AND l.brand IS NOT DISTINCT FROM p.brand
       AND l.material_group IS NOT DISTINCT FROM p.material_group
       AND l.division IS NOT DISTINCT FROM p.division
),
fact_sales_customer_only AS (
    SELECT
        l.sales_document AS sales_id, l.sales_document_item, c.customer_key, p.product_key, l.date_key,
        l.company_code, l.sales_organization, l.distribution_channel, l.plant, l.storage_location,
        l.shipping_condition AS shipping_mode, l.order_priority, l.payment_terms, l.incoterms,
        l.order_quantity AS quantity, l.net_unit_price AS unit_price, l.discount_pct, l.gross_amount,
        l.discount_amount, l.amount, l.cost_amount, l.profit, l.shipping_days
    FROM clean_lines l
    LEFT JOIN dim_customer c ON l.sold_to_customer = c.sold_to_customer
    LEFT JOIN dim_product p ON l.material_id = p.material_id
)
