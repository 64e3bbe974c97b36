-- needs: latest
SELECT 'order_line_without_fulfillment' AS status, count(*)::BIGINT AS line_keys FROM (
    SELECT DISTINCT sales_document, sales_document_item FROM order_lines_latest
    EXCEPT SELECT sales_document, sales_document_item FROM fulfillment_latest)
UNION ALL
SELECT 'fulfillment_without_order_line', count(*)::BIGINT FROM (
    SELECT DISTINCT sales_document, sales_document_item FROM fulfillment_latest
    EXCEPT SELECT sales_document, sales_document_item FROM order_lines_latest)
UNION ALL
SELECT 'line_with_conflicting_fulfillment', count(*)::BIGINT FROM (
    SELECT sales_document, sales_document_item FROM fulfillment_latest GROUP BY 1, 2 HAVING count(*) >= 2)
