-- needs: star
SELECT * FROM fact_sales
