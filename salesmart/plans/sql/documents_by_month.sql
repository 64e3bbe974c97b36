-- needs: sales_view
SELECT year, month, count(DISTINCT sales_id)::BIGINT AS sales_documents, count(*)::BIGINT AS lines
FROM sales_view WHERE year IS NOT NULL GROUP BY 1, 2
