-- needs: master_clean
SELECT * FROM customers_clean
