-- needs: typed_orders
-- Latest exported version of every order line and of its fulfillment.
order_lines_latest AS (
    SELECT DISTINCT * EXCLUDE (latest_at)
    FROM (
        SELECT *, max(extracted_at) OVER (PARTITION BY sales_document, sales_document_item) AS latest_at
        FROM typed_orders
        WHERE sales_document_item IS NOT NULL
    )
    WHERE extracted_at = latest_at
),
typed_fulfillment AS (
    SELECT
        sales_document,
        sales_document_item,
        PARSE_DATE(requested_delivery_date) AS requested_delivery_date,
        NORM(plant) AS plant,
        NORM(storage_location) AS storage_location,
        NORM(shipping_condition) AS shipping_condition,
        extracted_at
    FROM erp_fulfillment
),
fulfillment_latest AS (
    SELECT DISTINCT sales_document, sales_document_item, requested_delivery_date, plant, storage_location, shipping_condition
    FROM (
        SELECT *, max(extracted_at) OVER (PARTITION BY sales_document, sales_document_item) AS latest_at
        FROM typed_fulfillment
    )
    WHERE extracted_at = latest_at
)
