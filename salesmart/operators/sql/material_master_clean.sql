-- needs: master_clean
SELECT * FROM materials_clean
