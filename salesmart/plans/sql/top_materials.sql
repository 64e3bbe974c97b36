-- needs: sales_view
SELECT material_description, brand, EXACT_SUM(amount) AS revenue FROM sales_view
WHERE material_description IS NOT NULL AND brand IS NOT NULL
GROUP BY 1, 2 ORDER BY revenue DESC, material_description, brand LIMIT 10
