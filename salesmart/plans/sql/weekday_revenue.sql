-- needs: sales_view
SELECT day_name, EXACT_SUM(amount) AS revenue, count(DISTINCT sales_id)::BIGINT AS sales_documents
FROM sales_view WHERE day_name IS NOT NULL GROUP BY 1
