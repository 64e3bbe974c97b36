-- needs: clean_lines
SELECT
    sales_document AS sales_id, sales_document_item, sold_to_customer, material_id, date_key,
    company_code, sales_organization, distribution_channel, plant, storage_location,
    shipping_condition AS shipping_mode, order_priority, payment_terms, incoterms,
    order_quantity AS quantity, net_unit_price AS unit_price, discount_pct, gross_amount,
    discount_amount, amount, cost_amount, profit, shipping_days
FROM clean_lines
