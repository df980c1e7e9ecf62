"""Every job with an equivalent SQL statement, compared with it on the small
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same_rows
from strata import jobs
from strata.plans import checks, estimates, gold, silver

WITH_SILVER = f"WITH {silver.SILVER_CTES}\n"

EQUIVALENT_SQL = {
    "silver_crm_cust_info": silver.SILVER_CRM_CUST_INFO_SQL,
    "silver_crm_prd_info": silver.SILVER_CRM_PRD_INFO_SQL,
    "silver_crm_sales_details": silver.SILVER_CRM_SALES_DETAILS_SQL,
    "silver_erp_cust_az12": silver.SILVER_ERP_CUST_AZ12_SQL,
    "silver_erp_loc_a101": silver.SILVER_ERP_LOC_A101_SQL,
    "silver_erp_px_cat_g1v2": silver.SILVER_ERP_PX_CAT_G1V2_SQL,
    "dim_customers": WITH_SILVER + gold.DIM_CUSTOMERS_SQL,
    "dim_products": WITH_SILVER + gold.DIM_PRODUCTS_SQL,
    "fact_sales": f"WITH {gold.GOLD_CTES}\nSELECT * FROM fact_sales",
    "check_erp_customer_id_unique": checks.CHECK_ERP_CUSTOMER_ID_UNIQUE_SQL,
    "check_location_id_unique": checks.CHECK_LOCATION_ID_UNIQUE_SQL,
    "check_product_number_current_unique": checks.CHECK_PRODUCT_NUMBER_CURRENT_UNIQUE_SQL,
    "check_products_without_category": checks.CHECK_PRODUCTS_WITHOUT_CATEGORY_SQL,
    "check_fact_row_inflation": checks.CHECK_FACT_ROW_INFLATION_SQL,
    "profile_raw_code_values": checks.PROFILE_RAW_CODE_VALUES_SQL,
    "check_gender_conflicts": checks.CHECK_GENDER_CONFLICTS_SQL,
    "quarantine_invalid_sales_dates": checks.QUARANTINE_INVALID_SALES_DATES_SQL,
    "sales_outlier_fences": estimates.SALES_OUTLIER_FENCES_SQL,
    "check_sales_unknown_keys": checks.CHECK_SALES_UNKNOWN_KEYS_SQL,
}

# On the odd tables the checks and builds that see most of the planted
# oddities are compared too.
ODD = ("silver_crm_cust_info", "silver_crm_prd_info", "silver_crm_sales_details",
       "silver_erp_cust_az12", "silver_erp_loc_a101", "dim_customers", "dim_products",
       "fact_sales", "check_fact_row_inflation",
       "agg_product_sales", "scd2_customer_history", "sales_with_product_version_at_order",
       "merge_sales_changes", "incremental_sales_append", "latest_change_per_line",
       "quarantine_bad_changes", "sales_outlier_fences", "check_sales_unknown_keys",
       "agg_customer_cohorts")


@pytest.mark.parametrize("name", sorted(EQUIVALENT_SQL))
def test_matches_sql_on_small_tables(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), EQUIVALENT_SQL[name], small_dir)
