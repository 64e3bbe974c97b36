-- needs: latest, master_clean
SELECT 'missing_customer' AS kind, count(*)::BIGINT AS lines FROM order_lines_latest WHERE sold_to_customer IS NULL
UNION ALL
SELECT 'unknown_customer', count(*)::BIGINT FROM order_lines_latest
WHERE sold_to_customer IS NOT NULL AND sold_to_customer NOT IN (SELECT sold_to_customer FROM customers_clean)
UNION ALL
SELECT 'missing_material', count(*)::BIGINT FROM order_lines_latest WHERE material_id IS NULL
UNION ALL
SELECT 'unknown_material', count(*)::BIGINT FROM order_lines_latest
WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT material_id FROM materials_clean)
