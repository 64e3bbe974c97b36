-- needs: star
SELECT * FROM dim_product
