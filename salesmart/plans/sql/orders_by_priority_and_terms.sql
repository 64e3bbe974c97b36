-- needs: sales_view
SELECT order_priority, payment_terms, EXACT_SUM(amount) AS revenue, count(DISTINCT sales_id)::BIGINT AS sales_documents
FROM sales_view WHERE order_priority IS NOT NULL AND payment_terms IS NOT NULL GROUP BY 1, 2
