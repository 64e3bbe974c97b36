-- needs: sales_view
SELECT customer_segment, EXACT_SUM(amount) AS revenue, count(DISTINCT sales_id)::BIGINT AS sales_documents,
    EXACT_SUM(amount) / count(DISTINCT sales_id) AS avg_document_value
FROM sales_view WHERE customer_segment IS NOT NULL GROUP BY 1
