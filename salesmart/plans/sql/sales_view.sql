-- needs: sales_view
SELECT * FROM sales_view
