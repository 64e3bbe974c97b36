-- needs: sales_view
SELECT sold_to_customer, min(full_date) AS first_order_date, max(full_date) AS last_order_date,
    count(DISTINCT sales_id)::BIGINT AS sales_documents, count(*)::BIGINT AS lines, EXACT_SUM(amount) AS revenue
FROM sales_view WHERE sold_to_customer IS NOT NULL GROUP BY 1
