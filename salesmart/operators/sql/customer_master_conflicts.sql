-- needs: latest, master_clean
SELECT v.sold_to_customer, v.versions, coalesce(u.order_lines, 0)::BIGINT AS order_lines
FROM (SELECT sold_to_customer, count(*)::BIGINT AS versions FROM customers_clean GROUP BY 1 HAVING count(*) >= 2) v
LEFT JOIN (SELECT sold_to_customer, count(*) AS order_lines FROM order_lines_latest GROUP BY 1) u USING (sold_to_customer)
