-- needs: valid_lines, master_versions
SELECT
    o.sales_document, o.sales_document_item, o.order_date,
    o.sold_to_customer, c.valid_from AS customer_valid_from, c.customer_segment, c.customer_country,
    o.material_id, m.valid_from AS material_valid_from, m.product_category, m.brand,
    o.order_quantity, o.amount, o.amount - o.cost_amount AS profit
FROM (SELECT DISTINCT v.* FROM valid_rows v SEMI JOIN order_lines_latest l
      ON v.sales_document = l.sales_document AND v.sales_document_item = l.sales_document_item AND v.extracted_at = l.extracted_at) o
LEFT JOIN customer_versions c ON c.sold_to_customer = o.sold_to_customer
    AND epoch_us(c.valid_from) < epoch_us(CAST(o.order_date + 1 AS TIMESTAMP))
    AND (c.valid_to IS NULL OR epoch_us(c.valid_to) >= epoch_us(CAST(o.order_date + 1 AS TIMESTAMP)))
LEFT JOIN material_versions m ON m.material_id = o.material_id
    AND epoch_us(m.valid_from) < epoch_us(CAST(o.order_date + 1 AS TIMESTAMP))
    AND (m.valid_to IS NULL OR epoch_us(m.valid_to) >= epoch_us(CAST(o.order_date + 1 AS TIMESTAMP)))
