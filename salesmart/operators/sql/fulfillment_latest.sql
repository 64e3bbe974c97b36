-- needs: latest
SELECT * FROM fulfillment_latest
