-- needs: sales_view
SELECT sales_id, sales_document_item, full_date AS order_date, company_code, sales_organization, distribution_channel,
    customer_name, customer_segment, customer_country, material_description, product_category, brand, plant,
    storage_location, payment_terms, incoterms, quantity, gross_amount, discount_amount, amount, profit
FROM sales_view ORDER BY order_date, sales_id, sales_document_item
