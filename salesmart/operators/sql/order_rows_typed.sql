-- needs: typed_orders
SELECT * FROM typed_orders
