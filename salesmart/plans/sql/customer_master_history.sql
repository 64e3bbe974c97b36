-- needs: master_versions
SELECT * FROM customer_versions
