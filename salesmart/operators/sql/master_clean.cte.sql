-- Normalised masters, one row per distinct version.
customers_clean AS (
    SELECT DISTINCT
        NORM(sold_to_customer) AS sold_to_customer,
        NORM(customer_name) AS customer_name,
        NORM(customer_city) AS customer_city,
        NORM(customer_country) AS customer_country,
        NORM(customer_segment) AS customer_segment,
        NORM(customer_group) AS customer_group
    FROM erp_customers
    WHERE NORM(sold_to_customer) IS NOT NULL
),
materials_clean AS (
    SELECT DISTINCT
        NORM(material_id) AS material_id,
        NORM(material_description) AS material_description,
        NORM(product_category) AS product_category,
        NORM(brand) AS brand,
        NORM(material_group) AS material_group,
        NORM(division) AS division
    FROM erp_materials
    WHERE NORM(material_id) IS NOT NULL
)
