-- needs: star
-- Each fact row with its customer, product and date attributes.
sales_view AS (
    SELECT f.*,
        c.sold_to_customer, c.customer_name, c.customer_city, c.customer_country, c.customer_segment, c.customer_group,
        c.sales_organization AS sales_organization_customer, c.distribution_channel AS distribution_channel_customer,
        p.material_id, p.material_description, p.product_category, p.brand, p.material_group, p.division,
        d.full_date, d.year, d.quarter, d.month, d.month_name, d.day, d.day_name, d.week_of_year
    FROM fact_sales f
    LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    LEFT JOIN dim_product p ON f.product_key = p.product_key
    LEFT JOIN dim_date d ON f.date_key = d.date_key
)
