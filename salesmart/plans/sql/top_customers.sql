-- needs: sales_view
SELECT sold_to_customer, EXACT_SUM(amount) AS revenue, count(DISTINCT sales_id)::BIGINT AS sales_documents, count(*)::BIGINT AS lines
FROM sales_view WHERE sold_to_customer IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, sold_to_customer LIMIT 20
