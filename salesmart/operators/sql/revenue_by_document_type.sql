-- needs: clean_lines
SELECT document_type, count(*)::BIGINT AS lines, EXACT_SUM(amount) AS revenue,
    count(*) FILTER (WHERE net_unit_price = 0)::BIGINT AS zero_price_lines
FROM clean_lines WHERE document_type IS NOT NULL GROUP BY 1
