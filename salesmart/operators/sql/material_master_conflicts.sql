-- needs: latest, master_clean
SELECT v.material_id, v.versions, coalesce(u.order_lines, 0)::BIGINT AS order_lines
FROM (SELECT material_id, count(*)::BIGINT AS versions FROM materials_clean GROUP BY 1 HAVING count(*) >= 2) v
LEFT JOIN (SELECT material_id, count(*) AS order_lines FROM order_lines_latest GROUP BY 1) u USING (material_id)
