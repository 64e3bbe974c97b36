-- needs: latest, master_clean
-- Current lines joined with both masters and fulfillment: the 29-column staging row.
staged_lines AS (
    SELECT
        o.sales_document, o.document_type, o.sales_document_item, o.order_date, f.requested_delivery_date,
        o.company_code, o.sales_organization, o.distribution_channel, m.division, f.plant, f.storage_location,
        o.sold_to_customer, c.customer_name, c.customer_city, c.customer_country, c.customer_segment, c.customer_group,
        o.material_id, m.material_description, m.product_category, m.brand, m.material_group,
        f.shipping_condition, o.order_priority, o.payment_terms, o.incoterms,
        o.order_quantity, o.net_unit_price, o.discount_pct
    FROM order_lines_latest o
    LEFT JOIN customers_clean c ON o.sold_to_customer = c.sold_to_customer
    LEFT JOIN materials_clean m ON o.material_id = m.material_id
    LEFT JOIN fulfillment_latest f ON o.sales_document = f.sales_document AND o.sales_document_item = f.sales_document_item
)
