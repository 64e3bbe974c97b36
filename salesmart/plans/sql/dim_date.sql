-- needs: star
SELECT * FROM dim_date
