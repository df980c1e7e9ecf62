"""Silver layer: each raw table cleaned by its own rules.

Every build reads exactly one bronze table, stamps each row with the run's
load time and fits the silver schema (text over its declared width fails the
build).  Only the customer build drops rows; only the customer and product
builds shuffle (one grouped maximum and one window, each on its business key).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import amounts, dates, text
from strata.operators import cleanse, windows
from strata.sources.extracts import conform_to_schema
from strata.sources.schemas import SILVER

# Code sets of the cleansing rules: trimmed, upper-cased code -> label.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"R": "Road", "S": "Other Sales", "M": "Mountain", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country aliases (trimmed, upper-cased) -> standard country name.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# ERP customer ids carry this prefix; CRM customer numbers do not.
ERP_ID_PREFIX = "NAS"


def _finish(df: DataFrame, table: str, as_of: datetime, check_widths: bool) -> DataFrame:
    stamped = cleanse.stamp_load_time(df, as_of)
    if not check_widths:
        return stamped
    return conform_to_schema(stamped, SILVER[table], f"silver.{table}")


def silver_crm_cust_info(bronze: DataFrame, as_of: datetime,
                         check_widths: bool = True) -> DataFrame:
    """Customers: drop null ids, keep each id's newest rows (ties and copies
    survive; all rows when every date is null), trim names, decode codes."""
    kept = windows.latest_per_key(cleanse.drop_null_keys(bronze, ["cst_id"]),
                                  ["cst_id"], "cst_create_date")
    out = kept.select(
        "cst_id", "cst_key",
        text.strip_spaces("cst_firstname").alias("cst_firstname"),
        text.strip_spaces("cst_lastname").alias("cst_lastname"),
        text.decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        text.decode("cst_gender", CRM_GENDER).alias("cst_gender"),
        "cst_create_date",
    )
    return _finish(out, "crm_cust_info", as_of, check_widths)


# Versions of one product are ordered by start, then id; the remaining
# columns only break ties between rows that differ, so the result is
# deterministic.
PRODUCT_VERSION_ORDER = ("prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost",
                         "prd_line", "prd_end_dt")


def silver_crm_prd_info(bronze: DataFrame, as_of: datetime,
                        check_widths: bool = True) -> DataFrame:
    """Products: rebuild each version's end date from the next version's
    start (per raw key, before splitting), split the key into category id and
    product number, default a missing cost to 0, decode the line."""
    dated = windows.derive_validity_end_by_date(
        bronze, text.match_key("prd_key"), PRODUCT_VERSION_ORDER[1:], "prd_start_dt", "__end")
    split = cleanse.split_composite_key(dated, "prd_key", "cat_id")
    out = split.select(
        "prd_id", "cat_id", "prd_key", "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        text.decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt", F.col("__end").alias("prd_end_dt"),
    )
    return _finish(out, "crm_prd_info", as_of, check_widths)


def silver_crm_sales_details(bronze: DataFrame, as_of: datetime, check_widths: bool = True,
                             on_invalid_date: str = "error") -> DataFrame:
    """Sales lines: integer dates become dates (an invalid eight-digit date
    fails the build unless ``on_invalid_date='null'``); amount and price are
    repaired from the original values.  One row per input row."""
    out = bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        *[dates.int_to_date(c, on_invalid_date).alias(c)
          for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        amounts.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        amounts.derived_unit_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )
    return _finish(out, "crm_sales_details", as_of, check_widths)


def silver_erp_cust_az12(bronze: DataFrame, as_of: datetime,
                         check_widths: bool = True) -> DataFrame:
    """Demographics: strip the ERP id prefix, clear birth dates after the run
    time, decode gender.  No deduplication."""
    limit = F.lit(as_of).cast("timestamp_ntz")
    out = bronze.select(
        text.strip_prefix("cid", ERP_ID_PREFIX).alias("cid"),
        F.when(F.col("bdate").cast("timestamp_ntz") <= limit, F.col("bdate")).alias("bdate"),
        text.decode("gen", ERP_GENDER).alias("gen"),
    )
    return _finish(out, "erp_cust_az12", as_of, check_widths)


def silver_erp_loc_a101(bronze: DataFrame, as_of: datetime,
                        check_widths: bool = True) -> DataFrame:
    """Locations: remove hyphens from the id so it matches the CRM number,
    standardise country aliases; unknown countries pass through as given."""
    out = bronze.select(
        text.remove_chars("cid", "-").alias("cid"),
        text.standardize("cntry", COUNTRY_ALIASES).alias("cntry"),
    )
    return _finish(out, "erp_loc_a101", as_of, check_widths)


def silver_erp_px_cat_g1v2(bronze: DataFrame, as_of: datetime,
                           check_widths: bool = True) -> DataFrame:
    """Categories, copied unchanged."""
    out = bronze.select("id", "cat", "subcat", "maintenance")
    return _finish(out, "erp_px_cat_g1v2", as_of, check_widths)


SILVER_BUILDS: dict[str, Callable[[DataFrame, datetime], DataFrame]] = {
    "crm_cust_info": silver_crm_cust_info,
    "crm_prd_info": silver_crm_prd_info,
    "crm_sales_details": silver_crm_sales_details,
    "erp_cust_az12": silver_erp_cust_az12,
    "erp_loc_a101": silver_erp_loc_a101,
    "erp_px_cat_g1v2": silver_erp_px_cat_g1v2,
}


# Equivalent SQL (DuckDB) for the silver builds over the raw tables, with the
# run time fixed at 2026-06-30 00:00:00.  Used by the tests as an independent
# statement of the rules.
AS_OF_SQL = "TIMESTAMP '2026-06-30 00:00:00'"

SILVER_CRM_CUST_INFO_SQL = f"""
SELECT c.cst_id, c.cst_key,
       trim(c.cst_firstname, ' ') AS cst_firstname,
       trim(c.cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(c.cst_marital_status, ' ')) WHEN 'M' THEN 'Married'
            WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(c.cst_gender, ' ')) WHEN 'M' THEN 'Male'
            WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gender,
       c.cst_create_date,
       {AS_OF_SQL} AS dwh_create_date
FROM crm_cust_info c
JOIN (SELECT cst_id, max(cst_create_date) AS newest FROM crm_cust_info
      WHERE cst_id IS NOT NULL GROUP BY cst_id) m ON m.cst_id = c.cst_id
WHERE m.newest IS NULL OR c.cst_create_date = m.newest
"""

SILVER_CRM_PRD_INFO_SQL = f"""
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
            PARTITION BY upper(rtrim(prd_key, ' '))
            ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST,
                     prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST,
                     prd_end_dt NULLS FIRST) - 1 AS DATE) AS prd_end_dt,
       {AS_OF_SQL} AS dwh_create_date
FROM crm_prd_info
"""


def _int_date_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
            f"ELSE CAST(strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_CRM_SALES_DETAILS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity * abs(sls_price) IS NOT NULL
                       AND sls_sales <> sls_quantity * abs(sls_price))
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN trunc(sls_sales / nullif(sls_quantity, 0)) ELSE sls_price END
            AS INTEGER) AS sls_price,
       {AS_OF_SQL} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_ERP_CUST_AZ12_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN CAST(bdate AS TIMESTAMP) <= {AS_OF_SQL} THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_ERP_LOC_A101_SQL = f"""
SELECT trim(replace(cid, '-', ''), ' ') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE cntry END AS cntry,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_ERP_PX_CAT_G1V2_SQL = f"""
SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

# All six as named common table expressions, for SQL that reads silver.
SILVER_CTES = ",\n".join([
    f"silver_crm_cust_info AS ({SILVER_CRM_CUST_INFO_SQL})",
    f"silver_crm_prd_info AS ({SILVER_CRM_PRD_INFO_SQL})",
    f"silver_crm_sales_details AS ({SILVER_CRM_SALES_DETAILS_SQL})",
    f"silver_erp_cust_az12 AS ({SILVER_ERP_CUST_AZ12_SQL})",
    f"silver_erp_loc_a101 AS ({SILVER_ERP_LOC_A101_SQL})",
    f"silver_erp_px_cat_g1v2 AS ({SILVER_ERP_PX_CAT_G1V2_SQL})",
])
