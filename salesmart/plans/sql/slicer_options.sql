-- needs: sales_view
SELECT slicer, value FROM (
    SELECT DISTINCT 'year' AS slicer, CAST(year AS VARCHAR) AS value, year AS n FROM sales_view WHERE year IS NOT NULL
    UNION ALL SELECT DISTINCT 'product_category', product_category, NULL FROM sales_view WHERE product_category IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_segment', customer_segment, NULL FROM sales_view WHERE customer_segment IS NOT NULL
    UNION ALL SELECT DISTINCT 'distribution_channel', distribution_channel, NULL FROM sales_view WHERE distribution_channel IS NOT NULL
) ORDER BY slicer, n, value
