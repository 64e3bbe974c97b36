-- needs: sales_view
SELECT m.year, m.month, m.amount, p.amount AS prior_year_amount,
    CASE WHEN p.amount IS NULL OR p.amount = 0 THEN NULL ELSE (m.amount / p.amount - 1) * 100 END AS growth_pct
FROM (SELECT year, month, EXACT_SUM(amount) AS amount FROM sales_view WHERE year IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN (SELECT year, month, EXACT_SUM(amount) AS amount FROM sales_view WHERE year IS NOT NULL GROUP BY 1, 2) p
    ON p.year = m.year - 1 AND p.month = m.month
ORDER BY m.year, m.month
