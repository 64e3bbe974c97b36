-- needs: valid_lines
-- Replays the exports for every month's end.
SELECT
    known_month,
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    count(*) AS lines,
    EXACT_SUM(amount) AS revenue
FROM (
    SELECT DISTINCT known_month, v.*
    FROM (
        SELECT CAST(k.month AS DATE) AS known_month, t.sales_document, t.sales_document_item, max(t.extracted_at) AS extracted_at
        FROM typed_orders t, (
            SELECT unnest(generate_series(
                date_trunc('month', CAST(min(extracted_at) AS TIMESTAMP)), date_trunc('month', CAST(max(extracted_at) AS TIMESTAMP)), INTERVAL 1 MONTH
            )) AS month
            FROM erp_orders
        ) k
        WHERE t.sales_document_item IS NOT NULL AND epoch_us(t.extracted_at) < epoch_us(k.month + INTERVAL 1 MONTH)
        GROUP BY ALL
    ) latest
    JOIN valid_rows v USING (sales_document, sales_document_item, extracted_at)
)
GROUP BY ALL
