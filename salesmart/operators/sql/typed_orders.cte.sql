-- Every raw order row with text normalised and dates and numbers parsed leniently.
typed_orders AS (
    SELECT
        sales_document,
        NORM(document_type) AS document_type,
        sales_document_item,
        PARSE_DATE(order_date) AS order_date,
        NORM(company_code) AS company_code,
        NORM(sales_organization) AS sales_organization,
        NORM(distribution_channel) AS distribution_channel,
        NORM(sold_to_customer) AS sold_to_customer,
        NORM(material_id) AS material_id,
        NORM(order_priority) AS order_priority,
        NORM(payment_terms) AS payment_terms,
        NORM(incoterms) AS incoterms,
        PARSE_NUMBER(order_quantity) AS order_quantity,
        PARSE_NUMBER(net_unit_price) AS net_unit_price,
        coalesce(PARSE_NUMBER(discount_pct), 0.0) AS discount_pct,
        extracted_at
    FROM erp_orders
)
