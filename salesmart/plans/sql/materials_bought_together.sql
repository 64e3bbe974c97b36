-- needs: clean_lines
SELECT material_a, material_b, p.documents, a.documents AS documents_a, b.documents AS documents_b,
    CAST(p.documents AS DOUBLE) * everything / (CAST(a.documents AS DOUBLE) * b.documents) AS lift
FROM (
    SELECT x.material_id AS material_a, y.material_id AS material_b, count(DISTINCT x.sales_document) AS documents
    FROM clean_lines x JOIN clean_lines y ON x.sales_document = y.sales_document AND x.material_id < y.material_id
    GROUP BY ALL
) p
JOIN (SELECT material_id, count(DISTINCT sales_document) AS documents FROM clean_lines GROUP BY ALL) a ON a.material_id = material_a
JOIN (SELECT material_id, count(DISTINCT sales_document) AS documents FROM clean_lines GROUP BY ALL) b ON b.material_id = material_b
CROSS JOIN (SELECT count(DISTINCT sales_document) AS everything FROM clean_lines)
WHERE p.documents >= 2
