"""Every warehouse job as a function of (spark, folder of raw extracts).

The folder holds one ``<table>.parquet`` per raw source table.  Each function
builds what its job needs from those extracts and returns the job's result as
a DataFrame; jobs that store tables write them under a new folder inside the
session's ``spark.checkpoint.dir`` and return what they report.  ``as_of``
defaults to a fixed run time so that reruns over the same extracts reproduce
the same tables; pass the real run time in production.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (
    analytics,
    checks,
    estimates,
    feed,
    gold,
    history,
    insight,
    registry,
    upkeep,
    warehouse,
)
from strata.plans.frames import DEFAULT_AS_OF, WarehouseFrames
from strata.plans.silver import SILVER_BUILDS
from strata.session import scratch_folder
from strata.sources.extracts import read_raw
from strata.sources.schemas import BRONZE


def _frames(spark: SparkSession, data_dir: str, as_of: datetime) -> WarehouseFrames:
    return WarehouseFrames(spark, data_dir, as_of)


def new_warehouse(spark: SparkSession, prefix: str = "") -> warehouse.Warehouse:
    """An empty warehouse in a new folder under ``spark.checkpoint.dir``."""
    return warehouse.init_warehouse(spark, scratch_folder(spark, "warehouse"), prefix)


def _stored(spark: SparkSession, layer: str, table: str, rows: DataFrame) -> DataFrame:
    """Rows as a table of a new warehouse holds them, whose databases are named trial_*."""
    return warehouse.store_table(new_warehouse(spark, "trial_"), layer, table, rows)


def _with_raw_sales(spark: SparkSession, data_dir: str) -> tuple[warehouse.Warehouse, str]:
    """A new warehouse that holds the raw sales table only, and the id of the run."""
    wh, run_id = new_warehouse(spark, "trial_"), warehouse.new_run_id()
    warehouse.load_bronze(wh, data_dir, run_id,
                          skip=[("bronze", t) for t in BRONZE if t != "crm_sales_details"])
    return wh, run_id


# --- silver ---------------------------------------------------------------------------

def silver_crm_cust_info(spark: SparkSession, data_dir: str,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean customers: each id's newest rows, names trimmed, codes decoded."""
    return _frames(spark, data_dir, as_of).silver("crm_cust_info")


def silver_crm_prd_info(spark: SparkSession, data_dir: str,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean products: end dates rebuilt, key split, cost defaulted, line decoded."""
    return _frames(spark, data_dir, as_of).silver("crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, data_dir: str,
                             as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean sales lines: integer dates parsed, amount and price repaired."""
    return _frames(spark, data_dir, as_of).silver("crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, data_dir: str,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean demographics: id prefix stripped, future birth dates cleared."""
    return _frames(spark, data_dir, as_of).silver("erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, data_dir: str,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean locations: joinable ids, standard country names."""
    return _frames(spark, data_dir, as_of).silver("erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, data_dir: str,
                           as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The category list, copied into the clean layer."""
    return _frames(spark, data_dir, as_of).silver("erp_px_cat_g1v2")


# --- gold -----------------------------------------------------------------------------

def dim_customers(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with gap-free keys."""
    return _frames(spark, data_dir, as_of).dim_customers()


def dim_products(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product dimension of current versions with gap-free keys."""
    return _frames(spark, data_dir, as_of).dim_products()


def fact_sales(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact with both dimensions' surrogate keys."""
    return _frames(spark, data_dir, as_of).fact_sales()


# --- checks on silver -----------------------------------------------------------------

def _silver(spark: SparkSession, data_dir: str, table: str,
            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _frames(spark, data_dir, as_of).silver(table)


def check_customer_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer ids that are null or repeated."""
    return checks.check_customer_pk(_silver(spark, data_dir, "crm_cust_info"))


def check_customer_number_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer numbers with outer spaces."""
    return checks.check_customer_number_spaces(_silver(spark, data_dir, "crm_cust_info"))


def profile_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean marital status values."""
    return checks.profile_marital_status(_silver(spark, data_dir, "crm_cust_info"))


def check_product_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product version ids that are null or repeated."""
    return checks.check_product_pk(_silver(spark, data_dir, "crm_prd_info"))


def check_product_name_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product names with outer spaces."""
    return checks.check_product_name_spaces(_silver(spark, data_dir, "crm_prd_info"))


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product costs that are negative or null."""
    return checks.check_product_cost(_silver(spark, data_dir, "crm_prd_info"))


def profile_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean product line values."""
    return checks.profile_product_line(_silver(spark, data_dir, "crm_prd_info"))


def check_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product versions that end before they start."""
    return checks.check_product_date_order(_silver(spark, data_dir, "crm_prd_info"))


def check_raw_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw due dates that cannot be valid dates in range."""
    return checks.check_raw_due_dates(read_raw(spark, data_dir, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales lines ordered after their ship or due date."""
    return checks.check_sales_date_order(_silver(spark, data_dir, "crm_sales_details"))


def check_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean (sales, quantity, price) breaking the product rule."""
    return checks.check_sales_consistency(_silver(spark, data_dir, "crm_sales_details"))


def check_birthdate_range(spark: SparkSession, data_dir: str,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct clean birth dates before 1924 or after the run time."""
    return checks.check_birthdate_range(_silver(spark, data_dir, "erp_cust_az12", as_of), as_of)


def profile_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean ERP gender values."""
    return checks.profile_gender(_silver(spark, data_dir, "erp_cust_az12"))


def profile_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean country values, sorted."""
    return checks.profile_country(_silver(spark, data_dir, "erp_loc_a101"))


def check_category_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rows with padded text."""
    return checks.check_category_spaces(_silver(spark, data_dir, "erp_px_cat_g1v2"))


def profile_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct maintenance flag values."""
    return checks.profile_maintenance(_silver(spark, data_dir, "erp_px_cat_g1v2"))


def check_erp_customer_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ERP demographic ids that are null or repeated."""
    return checks.check_erp_customer_id_unique(_silver(spark, data_dir, "erp_cust_az12"))


def check_location_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ERP location ids that are null or repeated."""
    return checks.check_location_id_unique(_silver(spark, data_dir, "erp_loc_a101"))


# --- checks on gold -------------------------------------------------------------------

def check_customer_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer surrogate keys held by more than one row."""
    return checks.check_customer_key_unique(dim_customers(spark, data_dir))


def check_product_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product surrogate keys held by more than one row."""
    return checks.check_product_key_unique(dim_products(spark, data_dir))


def check_product_number_current_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product numbers with more than one current row."""
    return checks.check_product_number_current_unique(dim_products(spark, data_dir))


def check_products_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products whose category id has no category row."""
    return checks.check_products_without_category(dim_products(spark, data_dir))


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows missing their customer or product row."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return checks.check_fact_references(fr.fact_sales(), fr.dim_customers(), fr.dim_products())


def check_fact_row_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines against fact rows: how many lines were multiplied."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return checks.check_fact_row_inflation(fr.silver("crm_sales_details"), fr.fact_sales(),
                                           fr.dim_customers(), fr.dim_products())


def check_gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM against ERP gender pairs and how the dimension resolves them."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return checks.check_gender_conflicts(fr.silver("crm_cust_info"), fr.silver("erp_cust_az12"))


def check_text_widths(spark: SparkSession, data_dir: str,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Text columns with values wider than a layer declares."""
    raw = {t: read_raw(spark, data_dir, t) for t in BRONZE}
    unchecked = {t: build(raw[t], as_of, check_widths=False) for t, build in SILVER_BUILDS.items()}
    return checks.check_text_widths(raw, unchecked)


def profile_raw_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw value of the coded columns."""
    return checks.profile_raw_code_values({t: read_raw(spark, data_dir, t) for t in BRONZE})


def quarantine_invalid_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines with eight-digit dates that do not exist, set aside in a table of
    their own while the clean table is loaded with those dates null."""
    wh, run_id = _with_raw_sales(spark, data_dir)
    warehouse.load_silver_sales_quarantining_dates(wh, DEFAULT_AS_OF, run_id)
    return warehouse.read_table(wh, "silver", "quarantine_sales_dates")


def check_sales_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales lines whose keys find no dimension row, per reason."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return checks.check_sales_unknown_keys(fr.silver("crm_sales_details"), fr.dim_customers(),
                                           fr.dim_products())


def run_quality_checks(spark: SparkSession, data_dir: str,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load a warehouse, run the nineteen checks over it and store their results."""
    wh, run_id = new_warehouse(spark, "trial_"), warehouse.new_run_id()
    warehouse.load_bronze(wh, data_dir, run_id)
    warehouse.load_silver(wh, as_of, run_id)
    warehouse.load_gold(wh, run_id)
    return warehouse.check_warehouse(wh, run_id, as_of)


# --- analytics ------------------------------------------------------------------------

def agg_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly amount, quantity, orders, customers and lines, stored in the gold layer."""
    return _stored(spark, "gold", "agg_sales_monthly", analytics.agg_sales_monthly(
        _frames(spark, data_dir, DEFAULT_AS_OF).fact_sales()))


def agg_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer orders, amount, quantity, first and last order, stored in the gold layer."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return _stored(spark, "gold", "agg_customer_sales", analytics.agg_customer_sales(
        fr.fact_with(customer_cols=["customer_id"]), fr.dim_customers()))


def agg_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product lines, orders, customers, amount, quantity, mean price, stored in the
    gold layer."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return _stored(spark, "gold", "agg_product_sales", analytics.agg_product_sales(
        fr.fact_with(product_cols=["product_number"]), fr.dim_products()))


def agg_sales_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, orders and customers by country and order year."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return analytics.agg_sales_by_country_year(fr.fact_with(customer_cols=["country"]),
                                               fr.dim_customers())


def agg_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by category and subcategory with each one's share."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return analytics.agg_sales_by_category(
        fr.fact_with(product_cols=["category", "subcategory"]), fr.dim_products())


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products of each year, ties kept."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return analytics.top_products_by_revenue(fr.fact_with(product_cols=["product_number"]),
                                             fr.dim_products())


def sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly amount with running total and three-month average."""
    return analytics.sales_running_total(_frames(spark, data_dir, DEFAULT_AS_OF).fact_sales())


def product_yoy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's yearly amount beside the year before."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return analytics.product_yoy_performance(fr.fact_with(product_cols=["product_number"]),
                                             fr.dim_products())


def agg_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-order month and how many order later."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return analytics.agg_customer_cohorts(fr.fact_with(customer_cols=["customer_id"]),
                                          fr.dim_customers())


def agg_product_line_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per product line and category."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return analytics.agg_product_line_monthly(
        fr.fact_with(product_cols=["product_line", "category"]), fr.dim_products())


# --- history --------------------------------------------------------------------------

def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer history with validity ranges, stored as a table."""
    return _stored(spark, "gold", "customer_history", history.scd2_customer_history(
        read_raw(spark, data_dir, "crm_cust_info")))


def scd2_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 product history across category moves."""
    return history.scd2_product_history(_silver(spark, data_dir, "crm_prd_info"))


def sales_with_product_version_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with the product version valid at order."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return history.sales_with_product_version_at_order(fr.silver("crm_sales_details"),
                                                       fr.silver("crm_prd_info"))


# --- change feed ----------------------------------------------------------------------

def merge_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw sales table after the change feed was merged into it."""
    wh, run_id = _with_raw_sales(spark, data_dir)
    warehouse.apply_sales_changes(wh, read_raw(spark, data_dir, "crm_sales_changes"), run_id)
    return warehouse.read_table(wh, "bronze", "crm_sales_details")


def incremental_sales_append(spark: SparkSession, data_dir: str,
                             mark: datetime = feed.DEFAULT_MARK) -> DataFrame:
    """Inserted sales lines above the high-water mark, as appended to the stored raw table."""
    wh, run_id = _with_raw_sales(spark, data_dir)
    return warehouse.append_sales_increment(
        wh, read_raw(spark, data_dir, "crm_sales_changes"), run_id, mark)


def latest_change_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid change of every sales line."""
    return feed.latest_change_per_line(read_raw(spark, data_dir, "crm_sales_changes"))


def quarantine_bad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes with a missing or unknown operation, stored in a table of their own."""
    return _stored(spark, "bronze", "quarantine_sales_changes", feed.quarantine_bad_changes(
        read_raw(spark, data_dir, "crm_sales_changes")))


# --- estimates ------------------------------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    return estimates.approx_distinct_customers_monthly(_silver(spark, data_dir,
                                                               "crm_sales_details"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile amount per year."""
    return estimates.approx_sales_quantiles(_silver(spark, data_dir, "crm_sales_details"))


def sales_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines outside their product's interquartile fences."""
    return estimates.sales_outlier_fences(_silver(spark, data_dir, "crm_sales_details"))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of sales lines."""
    return estimates.approx_heavy_products(_silver(spark, data_dir, "crm_sales_details"))


def reconcile_sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steps from the raw sales total to the fact's total."""
    fr = _frames(spark, data_dir, DEFAULT_AS_OF)
    return checks.reconcile_sales_total(fr.raw("crm_sales_details"), fr.fact_sales())


# --- customers and products -----------------------------------------------------------

def products_bought_together(spark: SparkSession, data_dir: str,
                             min_orders: int = 10) -> DataFrame:
    """Products that customers buy in the same order."""
    return insight.products_bought_together(_silver(spark, data_dir, "crm_sales_details"),
                                            min_orders)


def customer_rfm_scores(spark: SparkSession, data_dir: str,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers scored by recency, frequency and amount of their orders."""
    return insight.customer_rfm_scores(_silver(spark, data_dir, "crm_sales_details"), as_of)


def forecast_product_demand(spark: SparkSession, data_dir: str,
                            cutoff: date = date(2025, 10, 1)) -> DataFrame:
    """Units of each product expected in the three months after a date."""
    return insight.forecast_product_demand(_silver(spark, data_dir, "crm_sales_details"), cutoff)


# --- stored warehouse -----------------------------------------------------------------
# Each of these builds a new warehouse in its own folder under the session's
# checkpoint directory and reports what it stored.

def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six raw extracts into a new warehouse's bronze layer."""
    wh = new_warehouse(spark)
    return warehouse.load_bronze(wh, data_dir, warehouse.new_run_id())


def load_silver(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load bronze, then refresh the six silver tables."""
    wh = new_warehouse(spark)
    run_id = warehouse.new_run_id()
    warehouse.load_bronze(wh, data_dir, run_id)
    return warehouse.load_silver(wh, as_of, run_id)


def load_gold(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load bronze and silver, then store and publish the gold tables."""
    wh = new_warehouse(spark)
    run_id = warehouse.new_run_id()
    warehouse.load_bronze(wh, data_dir, run_id)
    warehouse.load_silver(wh, as_of, run_id)
    return warehouse.load_gold(wh, run_id)


def warehouse_run(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A whole warehouse run: bronze, silver, gold and checks."""
    return warehouse.warehouse_run(new_warehouse(spark), data_dir, as_of)


def load_log(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The load log of a whole warehouse run."""
    wh = new_warehouse(spark)
    run_id = warehouse.new_run_id()
    warehouse.warehouse_run(wh, data_dir, as_of, run_id)
    return warehouse.load_log(wh, run_id)


def publish_gold_views(spark: SparkSession, data_dir: str,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the warehouse and list the published gold view columns."""
    wh = new_warehouse(spark)
    run_id = warehouse.new_run_id()
    warehouse.load_bronze(wh, data_dir, run_id)
    warehouse.load_silver(wh, as_of, run_id)
    warehouse.load_gold(wh, run_id)
    return warehouse.publish_gold_views(wh)


def declare_tables(spark: SparkSession, data_dir: str, layer: str = "silver",
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fill a warehouse, recreate one layer's tables without rows, and describe
    every bronze and silver column."""
    wh = new_warehouse(spark)
    warehouse.warehouse_run(wh, data_dir, as_of)
    warehouse.declare_tables(wh, layer, recreate=True)
    return warehouse.describe_tables(wh)


# --- upkeep of a stored warehouse -----------------------------------------------------
# These load a warehouse of their own first, in databases named trial_*.

def _loaded_warehouse(spark: SparkSession, data_dir: str, as_of: datetime) -> warehouse.Warehouse:
    """A warehouse after a whole run, with its aggregates and customer history stored."""
    wh, run_id = new_warehouse(spark, "trial_"), warehouse.new_run_id()
    warehouse.warehouse_run(wh, data_dir, as_of, run_id)
    warehouse.load_aggregates(wh, run_id)
    warehouse.load_customer_history(wh, run_id)
    return wh


def refresh_warehouse_from_changes(spark: SparkSession, data_dir: str,
                                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sales fact after the change feed has passed through a loaded warehouse."""
    wh = _loaded_warehouse(spark, data_dir, as_of)
    upkeep.refresh_from_changes(wh, read_raw(spark, data_dir, "crm_sales_changes"), as_of)
    named = gold.with_natural_keys(*(warehouse.read_table(wh, "gold", t) for t in
                                     ("fact_sales", "dim_customers", "dim_products")))
    return named.select("order_number", "product_number", "customer_id", "order_date",
                        "shipping_date", "due_date", "sales", "quantity", "price")


def scd1_customer_dimension(spark: SparkSession, data_dir: str,
                            first_until: date = date(2020, 12, 31),
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The customer registry after two loads: customers created up to a date, then all."""
    wh, run_id = new_warehouse(spark, "trial_"), warehouse.new_run_id()
    people = read_raw(spark, data_dir, "crm_cust_info")
    others = [SILVER_BUILDS[t](read_raw(spark, data_dir, t), as_of)
              for t in ("erp_cust_az12", "erp_loc_a101")]
    for load, part in enumerate((people.where(people.cst_create_date <= first_until), people), 1):
        clean = SILVER_BUILDS["crm_cust_info"](part, as_of)
        registry.load_registry(wh, gold.customer_rows(clean, *others), load, run_id)
    return warehouse.read_table(wh, "gold", registry.TABLE)


def erase_customers(spark: SparkSession, data_dir: str, who: str = "abs(cst_id) % 10 = 7",
                    as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Erase the customers that a condition on ``cst_id`` names from a loaded warehouse."""
    wh = _loaded_warehouse(spark, data_dir, as_of)
    ids = warehouse.read_table(wh, "bronze", "crm_cust_info").where(who)
    return upkeep.erase_customers(wh, ids, as_of)


def check_dimension_freshness(spark: SparkSession, data_dir: str,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Which gold tables hold rows from before ``as_of``, after a day on which silver was
    refreshed in two steps and gold was only rebuilt between them."""
    wh, run_id = new_warehouse(spark, "trial_"), warehouse.new_run_id()
    warehouse.warehouse_run(wh, data_dir, as_of - timedelta(days=1))
    steps = [warehouse.GOLD_SOURCES[t] for t in ("dim_customers", "dim_products")]
    for tables, then_gold in zip(steps, (True, False)):
        warehouse.load_silver(wh, as_of, run_id, [("silver", t) for t in BRONZE if t not in tables])
        if then_gold:
            warehouse.load_gold(wh, run_id, as_of=as_of)
    return upkeep.dimension_freshness(wh, as_of)
