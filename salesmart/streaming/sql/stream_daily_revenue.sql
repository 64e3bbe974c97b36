-- needs: clean_lines
SELECT order_date, count(*)::BIGINT AS lines, EXACT_SUM(amount) AS amount FROM clean_lines GROUP BY 1
