-- needs: sales_view
SELECT year, quarter, sales_organization, EXACT_SUM(amount) AS revenue FROM sales_view
WHERE year IS NOT NULL AND quarter IS NOT NULL AND sales_organization IS NOT NULL GROUP BY 1, 2, 3
