-- Versions of both masters with their periods, from the nightly exports.
customer_nights AS (
    SELECT DISTINCT
        NORM(sold_to_customer) AS sold_to_customer, NORM(customer_name) AS customer_name, NORM(customer_city) AS customer_city,
        NORM(customer_country) AS customer_country, NORM(customer_segment) AS customer_segment, NORM(customer_group) AS customer_group,
        extracted_at
    FROM erp_customer_exports
    WHERE NORM(sold_to_customer) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY NORM(sold_to_customer), extracted_at
        ORDER BY NORM(customer_name) DESC NULLS LAST, NORM(customer_city) DESC NULLS LAST, NORM(customer_country) DESC NULLS LAST,
            NORM(customer_segment) DESC NULLS LAST, NORM(customer_group) DESC NULLS LAST
    ) = 1
),
customer_changes AS (
    SELECT * FROM customer_nights
    WINDOW w AS (PARTITION BY sold_to_customer ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR (
        (customer_name, customer_city, customer_country, customer_segment, customer_group) IS DISTINCT FROM
        (lag(customer_name) OVER w, lag(customer_city) OVER w, lag(customer_country) OVER w, lag(customer_segment) OVER w, lag(customer_group) OVER w)
    )
),
customer_versions AS (
    SELECT * EXCLUDE (extracted_at), extracted_at AS valid_from,
        lead(extracted_at) OVER (PARTITION BY sold_to_customer ORDER BY extracted_at) AS valid_to
    FROM customer_changes
),
material_nights AS (
    SELECT DISTINCT
        NORM(material_id) AS material_id, NORM(material_description) AS material_description, NORM(product_category) AS product_category,
        NORM(brand) AS brand, NORM(material_group) AS material_group, NORM(division) AS division, extracted_at
    FROM erp_material_exports
    WHERE NORM(material_id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY NORM(material_id), extracted_at
        ORDER BY NORM(material_description) DESC NULLS LAST, NORM(product_category) DESC NULLS LAST, NORM(brand) DESC NULLS LAST,
            NORM(material_group) DESC NULLS LAST, NORM(division) DESC NULLS LAST
    ) = 1
),
material_changes AS (
    SELECT * FROM material_nights
    WINDOW w AS (PARTITION BY material_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR (
        (material_description, product_category, brand, material_group, division) IS DISTINCT FROM
        (lag(material_description) OVER w, lag(product_category) OVER w, lag(brand) OVER w, lag(material_group) OVER w, lag(division) OVER w)
    )
),
material_versions AS (
    SELECT * EXCLUDE (extracted_at), extracted_at AS valid_from,
        lead(extracted_at) OVER (PARTITION BY material_id ORDER BY extracted_at) AS valid_to
    FROM material_changes
)
