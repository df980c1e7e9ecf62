"""Declared schemas of the bronze, silver and gold tables.

Text columns carry their declared width (in characters) in the field metadata
under ``width``; loads fail when a value is longer.  Ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The order in which the layer loads process the six source tables: CRM
# customers, products and sales, then ERP demographics, locations and
# categories.
LOAD_ORDER = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def text(name: str, width: int | None = None) -> StructField:
    """A nullable string column, with its declared width when it has one."""
    return StructField(name, StringType(), True, {"width": width} if width else {})


def col(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, True)


def widths(schema: StructType) -> dict[str, int]:
    """Declared widths of a schema's text columns."""
    return {f.name: f.metadata["width"] for f in schema.fields if f.metadata.get("width")}


LOAD_STAMP = col("dwh_create_date", TimestampNTZType())

BRONZE = {
    "crm_cust_info": StructType([
        col("cst_id", LongType()), text("cst_key", 50), text("cst_firstname", 50),
        text("cst_lastname", 50), text("cst_marital_status", 10), text("cst_gender", 10),
        col("cst_create_date", DateType()),
    ]),
    "crm_prd_info": StructType([
        col("prd_id", LongType()), text("prd_key", 255), text("prd_nm", 255),
        col("prd_cost", IntegerType()), text("prd_line", 10), col("prd_start_dt", DateType()),
        col("prd_end_dt", DateType()),
    ]),
    "crm_sales_details": StructType([
        text("sls_ord_num", 50), text("sls_prd_key", 50), col("sls_cust_id", LongType()),
        col("sls_order_dt", IntegerType()), col("sls_ship_dt", IntegerType()),
        col("sls_due_dt", IntegerType()), col("sls_sales", IntegerType()),
        col("sls_quantity", IntegerType()), col("sls_price", IntegerType()),
    ]),
    "erp_cust_az12": StructType([text("cid", 50), col("bdate", DateType()), text("gen", 50)]),
    "erp_loc_a101": StructType([text("cid", 50), text("cntry", 50)]),
    "erp_px_cat_g1v2": StructType([
        text("id", 50), text("cat", 50), text("subcat", 50), text("maintenance", 50),
    ]),
}

SILVER = {
    "crm_cust_info": StructType(BRONZE["crm_cust_info"].fields + [LOAD_STAMP]),
    "crm_prd_info": StructType([
        col("prd_id", LongType()), text("cat_id", 50), text("prd_key", 50), text("prd_nm", 50),
        col("prd_cost", IntegerType()), text("prd_line", 50), col("prd_start_dt", DateType()),
        col("prd_end_dt", DateType()), LOAD_STAMP,
    ]),
    "crm_sales_details": StructType([
        text("sls_ord_num", 50), text("sls_prd_key", 50), col("sls_cust_id", LongType()),
        col("sls_order_dt", DateType()), col("sls_ship_dt", DateType()),
        col("sls_due_dt", DateType()), col("sls_sales", IntegerType()),
        col("sls_quantity", IntegerType()), col("sls_price", IntegerType()), LOAD_STAMP,
    ]),
    "erp_cust_az12": StructType(BRONZE["erp_cust_az12"].fields + [LOAD_STAMP]),
    "erp_loc_a101": StructType(BRONZE["erp_loc_a101"].fields + [LOAD_STAMP]),
    "erp_px_cat_g1v2": StructType(BRONZE["erp_px_cat_g1v2"].fields + [LOAD_STAMP]),
}

GOLD = {
    "dim_customers": StructType([
        col("customer_key", LongType()), col("customer_id", LongType()),
        text("customer_number"), text("first_name"), text("last_name"), text("country"),
        text("marital_status"), text("gender"), col("birthdate", DateType()),
        col("create_date", DateType()),
    ]),
    "dim_products": StructType([
        col("product_key", LongType()), col("product_id", LongType()), text("product_number"),
        text("product_name"), text("category_id"), text("category"), text("subcategory"),
        text("maintenance"), col("cost", IntegerType()), text("product_line"),
        col("start_date", DateType()),
    ]),
    "fact_sales": StructType([
        text("order_number"), col("product_key", LongType()), col("customer_key", LongType()),
        col("order_date", DateType()), col("shipping_date", DateType()),
        col("due_date", DateType()), col("sales", IntegerType()), col("quantity", IntegerType()),
        col("price", IntegerType()),
    ]),
}

# The sales change feed: one row per change to a sales line, in arrival order.
SALES_CHANGES = StructType([
    col("change_id", LongType()), col("change_ts", TimestampNTZType()), text("change_op"),
] + BRONZE["crm_sales_details"].fields)

SALES_COLUMNS = tuple(f.name for f in BRONZE["crm_sales_details"].fields)

# The stored load log: one row per table load.
LOAD_LOG = StructType([
    col("run_id", StringType()), col("layer", StringType()), col("table_name", StringType()),
    col("start_time", TimestampNTZType()), col("seconds", LongType()),
    col("status", StringType()), col("error", StringType()), col("row_count", LongType()),
    col("location", StringType()), col("load_order", IntegerType()),
    # The run's time; whether the table waits for others to be replaced with
    # it; and the stored versions it was built from.
    col("as_of", TimestampNTZType()), col("together", BooleanType()),
    col("inputs", ArrayType(StringType())),
])

# Tables replaced together: one row names all of them, as layer.table, with their new versions.
SWITCHES = StructType([
    col("run_id", StringType()), col("switched_at", TimestampNTZType()),
    col("tables", MapType(StringType(), StringType())),
])

CHECK_HISTORY = StructType([
    col("run_id", StringType()), col("check_name", StringType()), col("kind", StringType()),
    col("rows", LongType()), col("passed", BooleanType()),
    col("checked_at", TimestampNTZType()),
])

# Stored high-water marks of incremental loads: the last change time handled.
MARKS = StructType([
    col("name", StringType()), col("run_id", StringType()), col("mark", TimestampNTZType()),
])

__all__ = [
    "BRONZE", "SILVER", "GOLD", "SALES_CHANGES", "SALES_COLUMNS", "LOAD_ORDER", "GOLD_TABLES",
    "LOAD_LOG", "SWITCHES", "CHECK_HISTORY", "MARKS", "widths", "DoubleType",
]
