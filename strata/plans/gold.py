"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered 1..N without gaps by range partitioning and partition
offsets (no single-task window), materialised once per run, and joined to the
sales lines by their natural keys.  Text keys match ignoring case and trailing
spaces; null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators import cleanse, joins, windows
from strata.plans.silver import SILVER_CTES

CUSTOMER_COLUMNS = ("customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status", "gender", "birthdate", "create_date")
PRODUCT_COLUMNS = ("product_id", "product_number", "product_name", "category_id", "category",
                   "subcategory", "maintenance", "cost", "product_line", "start_date")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales", "quantity", "price")

# Key order: the required order first (customer id; product number then start
# date), then every other output column so that only identical rows tie.
CUSTOMER_KEY_ORDER = CUSTOMER_COLUMNS
PRODUCT_KEY_ORDER = ("product_number", "start_date", "product_id", "product_name",
                     "category_id", "category", "subcategory", "maintenance", "cost",
                     "product_line")


def customer_rows(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender and country.

    One row per matching combination: a repeated ERP id multiplies the
    customer.  Both lookups are as large as the customer table, so they are
    plain joins that adaptive execution may turn into broadcasts at run time.
    """
    erp = demo.select(text.match_key("cid").alias("__demo_key"), "bdate",
                      F.col("gen").alias("__erp_gen"))
    where = loc.select(text.match_key("cid").alias("__loc_key"), "cntry")
    key = text.match_key(F.col("cst_key"))
    joined = (cust.join(erp, key == F.col("__demo_key"), "left")
              .join(where, key == F.col("__loc_key"), "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        text.prefer_first(["cst_gender", "__erp_gen"]).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension with gap-free ``customer_key`` in customer-id order."""
    rows = customer_rows(cust, demo, loc)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER]
    return windows.assign_surrogate_keys(rows, "customer_key", order)


def product_rows(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current product versions with their category attributes.

    Categories are matched by id; an unknown one gives nulls.
    """
    current = cleanse.current_versions(prd, "prd_end_dt")
    cats = cat.select(text.match_key("id").alias("__cat_key"), "cat", "subcat", "maintenance")
    joined = current.join(cats, text.match_key(F.col("cat_id")) == F.col("__cat_key"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension with gap-free ``product_key`` in (number, start) order."""
    rows = product_rows(prd, cat)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER]
    return windows.assign_surrogate_keys(rows, "product_key", order)


def fact_lines(sales: DataFrame, customers: DataFrame, products: DataFrame,
               customer_cols: Sequence[str] = (), product_cols: Sequence[str] = ()) -> DataFrame:
    """Sales lines with the dimensions' surrogate keys and, optionally, any
    dimension attributes the caller wants carried along in the same join.

    Adaptive execution chooses each join from the dimension's measured size and
    splits a hot customer or product.
    Several matching dimension rows multiply a line; no match keeps it once
    with a null key.
    """
    joined = joins.lookup_surrogate_keys(sales, [
        (customers, F.col("sls_cust_id"), F.col("customer_id"),
         ["customer_key", *customer_cols]),
        (products, text.match_key(F.col("sls_prd_key")), text.match_key(F.col("product_number")),
         ["product_key", *product_cols]),
    ])
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        *customer_cols, *product_cols)


def with_natural_keys(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with the customer id and product number that its surrogate keys name."""
    named = with_dimension(with_dimension(fact, customers, "customer_key", ["customer_id"]),
                           products, "product_key", ["product_number"])
    return named.select("order_number", "product_number", "customer_id", *FACT_COLUMNS[3:])


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales fact: every silver sales line with both surrogate keys."""
    return fact_lines(sales, customers, products)


def with_dimension(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Attach dimension attributes to fact rows by surrogate key, unless the
    fact already carries them.  A null or unknown key gives nulls."""
    if all(c in fact.columns for c in cols):
        return fact
    side = dim.select(F.col(key).alias("__dim_key"), *cols)
    return fact.join(side, fact[key] == F.col("__dim_key"), "left").drop("__dim_key")


def _order_sql(cols: Sequence[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


# Equivalent SQL (DuckDB) for the gold tables, as common table expressions
# over the silver ones; keys follow the same total order as the Spark build.
DIM_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_order_sql(CUSTOMER_KEY_ORDER)}) AS BIGINT)
         AS customer_key, *
FROM (SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
             c.cst_firstname AS first_name, c.cst_lastname AS last_name, b.cntry AS country,
             c.cst_marital_status AS marital_status,
             coalesce(nullif(c.cst_gender, 'n/a'), nullif(a.gen, 'n/a'), 'n/a') AS gender,
             a.bdate AS birthdate, c.cst_create_date AS create_date
      FROM silver_crm_cust_info c
      LEFT JOIN silver_erp_cust_az12 a ON upper(rtrim(a.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
      LEFT JOIN silver_erp_loc_a101 b ON upper(rtrim(b.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))
"""

DIM_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_order_sql(PRODUCT_KEY_ORDER)}) AS BIGINT)
         AS product_key, *
FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
             p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory,
             k.maintenance AS maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
             p.prd_start_dt AS start_date
      FROM silver_crm_prd_info p
      LEFT JOIN silver_erp_px_cat_g1v2 k ON upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' '))
      WHERE p.prd_end_dt IS NULL)
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, dp.product_key, dc.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_crm_sales_details s
LEFT JOIN dim_customers dc ON dc.customer_id = s.sls_cust_id
LEFT JOIN dim_products dp
       ON upper(rtrim(dp.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
"""

GOLD_CTES = ",\n".join([
    SILVER_CTES,
    f"dim_customers AS ({DIM_CUSTOMERS_SQL})",
    f"dim_products AS ({DIM_PRODUCTS_SQL})",
    f"fact_sales AS ({FACT_SALES_SQL})",
])
