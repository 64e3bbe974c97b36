-- needs: sales_view
SELECT year, month, month_name, EXACT_SUM(profit) AS profit, substr(month_name, 1, 3) || ' ' || CAST(year AS VARCHAR) AS period
FROM sales_view WHERE year IS NOT NULL GROUP BY 1, 2, 3 ORDER BY year, month
