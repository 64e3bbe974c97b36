SELECT *, count(*)::BIGINT AS copies FROM erp_orders GROUP BY ALL HAVING count(*) >= 2
