"""Fixed schemas and column lists of the ERP extracts and the sales star.

Extracts are always read with these schemas, never inferred, so a changed
export fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, DT, TS = StringType(), LongType(), DoubleType(), IntegerType(), DateType(), TimestampType()

# Raw extracts as the nightly export lands them.
CUSTOMERS = _schema(
    ("sold_to_customer", S),
    ("customer_name", S),
    ("customer_city", S),
    ("customer_country", S),
    ("customer_segment", S),
    ("customer_group", S),
)
MATERIALS = _schema(
    ("material_id", S),
    ("material_description", S),
    ("product_category", S),
    ("brand", S),
    ("material_group", S),
    ("division", S),
)
ORDERS = _schema(
    ("sales_document", L),
    ("document_type", S),
    ("sales_document_item", L),
    ("order_date", S),
    ("company_code", S),
    ("sales_organization", S),
    ("distribution_channel", S),
    ("sold_to_customer", S),
    ("material_id", S),
    ("order_priority", S),
    ("payment_terms", S),
    ("incoterms", S),
    ("order_quantity", S),
    ("net_unit_price", S),
    ("discount_pct", S),
    ("extracted_at", TS),
)
FULFILLMENT = _schema(
    ("sales_document", L),
    ("sales_document_item", L),
    ("requested_delivery_date", S),
    ("plant", S),
    ("storage_location", S),
    ("shipping_condition", S),
    ("extracted_at", TS),
)

EXTRACT_SCHEMAS = {
    "erp_customers": CUSTOMERS,
    "erp_materials": MATERIALS,
    "erp_orders": ORDERS,
    "erp_fulfillment": FULFILLMENT,
}

# The nightly exports of the masters, with their export time.
MASTER_EXPORT_SCHEMAS = {
    "erp_customer_exports": StructType([*CUSTOMERS.fields, StructField("extracted_at", TS)]),
    "erp_material_exports": StructType([*MATERIALS.fields, StructField("extracted_at", TS)]),
}

LINE_KEY = ["sales_document", "sales_document_item"]

# The 29 columns of a staged order line, in the order the warehouse build expects.
STAGED_LINE_COLUMNS = [
    "sales_document",
    "document_type",
    "sales_document_item",
    "order_date",
    "requested_delivery_date",
    "company_code",
    "sales_organization",
    "distribution_channel",
    "division",
    "plant",
    "storage_location",
    "sold_to_customer",
    "customer_name",
    "customer_city",
    "customer_country",
    "customer_segment",
    "customer_group",
    "material_id",
    "material_description",
    "product_category",
    "brand",
    "material_group",
    "shipping_condition",
    "order_priority",
    "payment_terms",
    "incoterms",
    "order_quantity",
    "net_unit_price",
    "discount_pct",
]

MEASURE_COLUMNS = [
    "date_key",
    "gross_amount",
    "discount_amount",
    "amount",
    "unit_cost",
    "cost_amount",
    "profit",
    "shipping_days",
]

CUSTOMER_MEMBER = [
    "sold_to_customer",
    "customer_name",
    "customer_city",
    "customer_country",
    "customer_segment",
    "customer_group",
    "sales_organization",
    "distribution_channel",
]
PRODUCT_MEMBER = [
    "material_id",
    "material_description",
    "product_category",
    "brand",
    "material_group",
    "division",
]

DIM_CUSTOMER = _schema(("customer_key", L), *[(c, S) for c in CUSTOMER_MEMBER])
DIM_PRODUCT = _schema(("product_key", L), *[(c, S) for c in PRODUCT_MEMBER])
DIM_DATE = _schema(
    ("date_key", I),
    ("full_date", DT),
    ("year", I),
    ("quarter", I),
    ("month", I),
    ("month_name", S),
    ("day", I),
    ("day_name", S),
    ("week_of_year", I),
)
FACT_SALES = _schema(
    ("sales_id", L),
    ("sales_document_item", L),
    ("customer_key", L),
    ("product_key", L),
    ("date_key", I),
    ("company_code", S),
    ("sales_organization", S),
    ("distribution_channel", S),
    ("plant", S),
    ("storage_location", S),
    ("shipping_mode", S),
    ("order_priority", S),
    ("payment_terms", S),
    ("incoterms", S),
    ("quantity", D),
    ("unit_price", D),
    ("discount_pct", D),
    ("gross_amount", D),
    ("discount_amount", D),
    ("amount", D),
    ("cost_amount", D),
    ("profit", D),
    ("shipping_days", I),
)
FACT_COLUMNS = FACT_SALES.fieldNames()

# Storage-only partition column of the stored fact: the order year.
FACT_PARTITION = "order_year"

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}
