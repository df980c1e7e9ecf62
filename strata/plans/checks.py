"""Warehouse data-quality checks.

Violation checks return the offending rows and pass when empty; profiles
return distinct values to be read.  A predicate that evaluates to null is not
a violation.  Each check is a small plan over one or two tables; the runner
counts all of them in a single Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import amounts, dates, text
from strata.operators import joins, quality
from strata.plans.gold import CUSTOMER_COLUMNS, FACT_COLUMNS, GOLD_CTES, PRODUCT_COLUMNS
from strata.plans.silver import SILVER_CTES
from strata.sources.schemas import BRONZE, SILVER, widths

# Birth dates before this day are implausible.
OLDEST_BIRTHDATE = date(1924, 1, 1)
# Raw integer due dates must lie in this range.
RAW_DATE_RANGE = (19000101, 20500101)


# --- silver customers -----------------------------------------------------------------

def check_customer_pk(cust: DataFrame) -> DataFrame:
    """Customer ids that are null or occur more than once, with their count."""
    return quality.duplicate_keys(cust, ["cst_id"])


def check_customer_number_spaces(cust: DataFrame) -> DataFrame:
    """Customer numbers with leading or trailing spaces, one row per row."""
    return quality.padded_rows(cust, ["cst_key"]).select("cst_key")


def profile_marital_status(cust: DataFrame) -> DataFrame:
    return quality.distinct_values(cust, ["cst_marital_status"])


# --- silver products ------------------------------------------------------------------

def check_product_pk(prd: DataFrame) -> DataFrame:
    return quality.duplicate_keys(prd, ["prd_id"])


def check_product_name_spaces(prd: DataFrame) -> DataFrame:
    return quality.padded_rows(prd, ["prd_nm"]).select("prd_nm")


def check_product_cost(prd: DataFrame) -> DataFrame:
    """Negative or null costs; zero passes."""
    return prd.filter((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def profile_product_line(prd: DataFrame) -> DataFrame:
    return quality.distinct_values(prd, ["prd_line"])


def check_product_date_order(prd: DataFrame) -> DataFrame:
    """Whole rows whose end date is before their start date."""
    return quality.violations(prd, F.col("prd_end_dt") < F.col("prd_start_dt"))


# --- sales ----------------------------------------------------------------------------

def check_raw_due_dates(bronze_sales: DataFrame) -> DataFrame:
    """Raw due dates that cannot be valid ``yyyymmdd`` dates in range; 0 shows as null."""
    low, high = RAW_DATE_RANGE
    bad = dates.int_date_out_of_range("sls_due_dt", low, high)
    return bronze_sales.filter(bad).select(
        F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Whole rows ordered after their ship date or due date."""
    late = (F.col("sls_order_dt") > F.col("sls_ship_dt")) | \
           (F.col("sls_order_dt") > F.col("sls_due_dt"))
    return quality.violations(sales, late)


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) breaking sales = quantity x price,
    or with a null or non-positive member; sorted, nulls first."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p))
    triples = quality.violations(sales, bad).select("sls_sales", "sls_quantity", "sls_price")
    return quality.sorted_report(triples.distinct(), ["sls_sales", "sls_quantity", "sls_price"])


# --- ERP tables -----------------------------------------------------------------------

def check_birthdate_range(demo: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the run time."""
    b = F.col("bdate")
    bad = (b < F.lit(OLDEST_BIRTHDATE)) | \
          (b.cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz"))
    return quality.violations(demo, bad).select("bdate").distinct()


def profile_gender(demo: DataFrame) -> DataFrame:
    return quality.distinct_values(demo, ["gen"])


def profile_country(loc: DataFrame) -> DataFrame:
    return quality.sorted_report(quality.distinct_values(loc, ["cntry"]), ["cntry"])


def check_category_spaces(cat: DataFrame) -> DataFrame:
    return quality.padded_rows(cat, ["cat", "subcat", "maintenance"])


def profile_maintenance(cat: DataFrame) -> DataFrame:
    return quality.distinct_values(cat, ["maintenance"])


def check_erp_customer_id_unique(demo: DataFrame) -> DataFrame:
    """ERP demographic ids that are null or repeated (they multiply customers)."""
    return quality.duplicate_keys(demo, ["cid"])


def check_location_id_unique(loc: DataFrame) -> DataFrame:
    """ERP location ids that are null or repeated (they multiply customers)."""
    return quality.duplicate_keys(loc, ["cid"])


# --- gold -----------------------------------------------------------------------------

def check_customer_key_unique(dim: DataFrame) -> DataFrame:
    return quality.duplicate_keys(dim, ["customer_key"], flag_null=False)


def check_product_key_unique(dim: DataFrame) -> DataFrame:
    return quality.duplicate_keys(dim, ["product_key"], flag_null=False)


def check_product_number_current_unique(dim: DataFrame) -> DataFrame:
    """Product numbers with more than one current row (they multiply sales)."""
    return quality.duplicate_keys(dim, ["product_number"], flag_null=False, skip_null=True)


def check_products_without_category(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("category").isNull()).select("product_number", "category_id")


def check_fact_references(fact: DataFrame, customers: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Fact rows missing their customer or product row, with both dimensions'
    columns (their keys renamed ``dim_customer_key`` and ``dim_product_key``)."""
    return joins.find_orphans(fact.select(*FACT_COLUMNS), [
        (customers.select("customer_key", *CUSTOMER_COLUMNS), "customer_key", "customer_key"),
        (products.select("product_key", *PRODUCT_COLUMNS), "product_key", "product_key"),
    ])


def check_fact_row_inflation(sales: DataFrame, fact: DataFrame, customers: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Silver lines against fact rows.

    A line yields (matching customer rows, at least 1) x (matching product
    rows, at least 1) fact rows, so the lines multiplied are counted from the
    per-key row counts of the two dimensions, without numbering the lines.
    """
    per_customer = customers.groupBy(F.col("customer_id").alias("__cid")).agg(
        F.count(F.lit(1)).alias("__mc"))
    per_product = products.groupBy(text.match_key("product_number").alias("__pkey")).agg(
        F.count(F.lit(1)).alias("__mp"))
    lines = (sales.select("sls_cust_id", "sls_prd_key")
             .join(per_customer, F.col("sls_cust_id") == F.col("__cid"), "left")
             .join(per_product, text.match_key(F.col("sls_prd_key")) == F.col("__pkey"), "left"))
    fanout = F.coalesce(F.col("__mc"), F.lit(1)) * F.coalesce(F.col("__mp"), F.lit(1))
    none = F.lit(None).cast("long")
    summary = lines.agg(F.count(F.lit(1)).alias("silver_rows"), none.alias("fact_rows"),
                        F.count(F.when(fanout > 1, 1)).alias("lines_multiplied"))
    fact_rows = fact.agg(none.alias("silver_rows"), F.count(F.lit(1)).alias("fact_rows"),
                         none.alias("lines_multiplied"))
    # Two single-row aggregates, one value each per column: a union and a
    # maximum per column make them one row.
    out = summary.unionByName(fact_rows).agg(
        *[F.max(c).alias(c) for c in ("silver_rows", "fact_rows", "lines_multiplied")])
    return out.select(
        "silver_rows", "fact_rows",
        (F.col("fact_rows") - F.col("silver_rows")).alias("extra_rows"),  # negative: lost rows
        "lines_multiplied")


def check_gender_conflicts(cust: DataFrame, demo: DataFrame) -> DataFrame:
    """Matched (CRM gender, ERP gender) pairs with their count and the
    dimension's resolution; ERP gender is null for customers with no match.

    Rows are counted per key before the join, so repeated keys on both sides
    are multiplied as numbers, not as rows."""
    crm = cust.groupBy(text.match_key("cst_key").alias("__crm"),
                       F.col("cst_gender").alias("crm_gender")).agg(F.count(F.lit(1)).alias("__n"))
    erp = demo.groupBy(text.match_key("cid").alias("__erp"),
                       F.col("gen").alias("erp_gender")).agg(F.count(F.lit(1)).alias("__m"))
    counted = (crm.join(erp, F.col("__crm") == F.col("__erp"), "left")
               .groupBy("crm_gender", "erp_gender")
               .agg(F.sum(F.col("__n") * F.coalesce("__m", F.lit(1))).alias("pairs")))
    return counted.withColumn("resolved", text.prefer_first(["crm_gender", "erp_gender"]))


# Steps from the raw sales total to the fact's, in report order.
TOTAL_COMPONENTS = ("raw total", "missing amount", "non-positive amount", "inconsistent amount",
                    "clean total", "repeated dimension rows", "fact total")


def reconcile_sales_total(bronze_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """How the raw sales total becomes the fact's: one row per component.

    Repaired lines are split by what was wrong with the raw amount, with the
    amount that the repair added; dimension rows with the same key add the rest.
    Either table is scanned once and aggregated before anything is shuffled.
    """
    raw = F.col("sls_sales").cast("long")
    clean = amounts.repaired_amount("sls_sales", "sls_quantity", "sls_price").cast("long")
    added = F.coalesce(clean, F.lit(0)) - F.coalesce(raw, F.lit(0))
    changed = ~raw.eqNullSafe(clean)
    always = F.lit(True)
    parts = [(1, always, raw, 1), (2, changed & raw.isNull(), added, 1),
             (3, changed & (raw <= 0), added, 1), (4, changed & (raw > 0), added, 1),
             (5, always, clean, 1), (6, always, clean, -1)]
    # The sixth component is the fact's total less the clean one: both add to its row.
    both = _totals(bronze_sales, parts).unionByName(
        _totals(fact, [(n, always, F.col("sales").cast("long"), 1) for n in (6, 7)]))
    names = F.array(*map(F.lit, TOTAL_COMPONENTS))
    return (both.groupBy("position").agg(F.sum("lines").alias("lines"),
                                         F.sum("amount").alias("amount"))
            .select("position", F.element_at(names, F.col("position")).alias("component"),
                    "lines", "amount"))


def _totals(df: DataFrame, parts: list[tuple[int, Column, Column, int]]) -> DataFrame:
    """A row (position, lines, amount) for each (position, condition, amount, sign)."""
    sums = df.agg(*[F.struct(
        F.lit(position).alias("position"), (sign * F.count(F.when(where, 1))).alias("lines"),
        (sign * F.coalesce(F.sum(F.when(where, amount)), F.lit(0))).alias("amount"))
        .alias(f"__t{i}") for i, (position, where, amount, sign) in enumerate(parts)])
    return sums.select(F.explode(F.array(*sums.columns)).alias("t")).select("t.*")


# Reasons a sales line finds no dimension row, in report order.
UNKNOWN_KEY_REASONS = ("null customer id", "unknown customer id", "null product number",
                       "unknown product number")


def check_sales_unknown_keys(sales: DataFrame, customers: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Silver sales lines whose customer id or product number finds no
    dimension row, counted per reason (all four reasons always reported).

    The dimensions are reduced to their distinct natural keys, so the lookups
    never multiply lines; a line with both problems counts under both.
    """
    cust = (customers.select(F.col("customer_id").alias("__c")).distinct()
            .withColumn("__has_c", F.lit(True)))
    prod = (products.select(text.match_key("product_number").alias("__p")).distinct()
            .withColumn("__has_p", F.lit(True)))
    lines = (sales.select("sls_cust_id", "sls_prd_key")
             .join(cust, F.col("sls_cust_id") == F.col("__c"), "left")
             .join(prod, text.match_key(F.col("sls_prd_key")) == F.col("__p"), "left"))
    cid, pkey = F.col("sls_cust_id"), F.col("sls_prd_key")
    conditions = (cid.isNull(), cid.isNotNull() & F.col("__has_c").isNull(),
                  pkey.isNull(), pkey.isNotNull() & F.col("__has_p").isNull())
    counts = lines.agg(*[F.count(F.when(c, 1)).alias(f"__r{i}")
                         for i, c in enumerate(conditions)])
    rows = [F.struct(F.lit(reason).alias("reason"), F.col(f"__r{i}").alias("lines"))
            for i, reason in enumerate(UNKNOWN_KEY_REASONS)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# --- raw extracts ---------------------------------------------------------------------

# Raw coded columns whose values the decode rules are built from.
CODED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gender"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def profile_raw_code_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every raw value of the coded columns (exact; null is a value)."""
    parts = [raw[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                           F.col(c).alias("raw_value"))
             for t, c in CODED_COLUMNS]
    values = reduce(DataFrame.unionByName, parts)
    return values.groupBy("table_name", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"))


def _width_report(df: DataFrame, layer: str, table: str, limits: Mapping[str, int]) -> DataFrame:
    """One pass over a table: per text column, values over width and max length."""
    aggs = []
    for c, w in limits.items():
        n = F.char_length(F.col(c))
        aggs += [F.count(F.when(n > w, 1)).alias(f"{c}__over"), F.max(n).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("width"),
                     F.col(f"{c}__over").alias("over_width"),
                     F.col(f"{c}__max").alias("max_length"))
            for c, w in limits.items()]
    return (stats.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "r.*")
            .filter(F.col("over_width") > 0))


def check_text_widths(raw: Mapping[str, DataFrame],
                      silver_unchecked: Mapping[str, DataFrame]) -> DataFrame:
    """Text columns with values longer than the width their layer declares.

    ``silver_unchecked`` are the silver builds' outputs before width
    enforcement (the builds with ``check_widths=False``).
    """
    parts = [_width_report(raw[t], "bronze", t, widths(BRONZE[t])) for t in BRONZE]
    parts += [_width_report(silver_unchecked[t], "silver", t, widths(SILVER[t])) for t in SILVER]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("layer", "table_name", "column_name", F.col("width").cast("int"),
                      F.col("over_width").cast("long"), F.col("max_length").cast("int"))


def quarantine_invalid_sales_dates(bronze_sales: DataFrame) -> DataFrame:
    """Raw sales lines with an eight-digit date that is not a calendar date,
    naming the bad columns in order."""
    cols = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    bad = [F.when(dates.int_date_is_invalid(c), F.lit(c)) for c in cols]
    any_bad = reduce(lambda a, b: a | b, [dates.int_date_is_invalid(c) for c in cols])
    return bronze_sales.filter(any_bad).select(
        "sls_ord_num", "sls_prd_key", F.concat_ws(",", *bad).alias("bad_columns"))


# --- the nineteen warehouse checks, run together --------------------------------------

PROFILES = ("profile_marital_status", "profile_product_line", "profile_gender",
            "profile_country", "profile_maintenance")


def warehouse_checks(silver: Callable[[str], DataFrame], bronze_sales: DataFrame,
                     customers: DataFrame, products: DataFrame, fact: DataFrame,
                     as_of: datetime) -> dict[str, DataFrame]:
    """The nineteen checks of a loaded warehouse, by name, in run order."""
    cust, prd = silver("crm_cust_info"), silver("crm_prd_info")
    sales, demo = silver("crm_sales_details"), silver("erp_cust_az12")
    loc, cat = silver("erp_loc_a101"), silver("erp_px_cat_g1v2")
    return {
        "check_customer_pk": check_customer_pk(cust),
        "check_customer_number_spaces": check_customer_number_spaces(cust),
        "profile_marital_status": profile_marital_status(cust),
        "check_product_pk": check_product_pk(prd),
        "check_product_name_spaces": check_product_name_spaces(prd),
        "check_product_cost": check_product_cost(prd),
        "profile_product_line": profile_product_line(prd),
        "check_product_date_order": check_product_date_order(prd),
        "check_raw_due_dates": check_raw_due_dates(bronze_sales),
        "check_sales_date_order": check_sales_date_order(sales),
        "check_sales_consistency": check_sales_consistency(sales),
        "check_birthdate_range": check_birthdate_range(demo, as_of),
        "profile_gender": profile_gender(demo),
        "profile_country": profile_country(loc),
        "check_category_spaces": check_category_spaces(cat),
        "profile_maintenance": profile_maintenance(cat),
        "check_customer_key_unique": check_customer_key_unique(customers),
        "check_product_key_unique": check_product_key_unique(products),
        "check_fact_references": check_fact_references(fact, customers, products),
    }


def run_quality_checks(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every check, its kind, and whether it passed (null for
    profiles).  All counts are one union of single-row aggregates, so Spark
    runs them as one job."""
    parts = []
    for name, df in checks.items():
        kind = "profile" if name in PROFILES else "violation"
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("check_name"), F.lit(kind).alias("kind"), "rows"))
    counts = reduce(DataFrame.unionByName, parts)
    return counts.withColumn(
        "passed", F.when(F.col("kind") == "violation", F.col("rows") == 0))


# --- equivalent SQL (DuckDB) -----------------------------------------------------------

def _silver_sql(body: str) -> str:
    return f"WITH {SILVER_CTES}\n{body}"


def _gold_sql(body: str) -> str:
    return f"WITH {GOLD_CTES}\n{body}"


CHECK_ERP_CUSTOMER_ID_UNIQUE_SQL = _silver_sql("""
SELECT cid, count(*) AS duplicate_count FROM silver_erp_cust_az12
GROUP BY cid HAVING count(*) > 1 OR cid IS NULL""")
CHECK_LOCATION_ID_UNIQUE_SQL = _silver_sql("""
SELECT cid, count(*) AS duplicate_count FROM silver_erp_loc_a101
GROUP BY cid HAVING count(*) > 1 OR cid IS NULL""")
CHECK_PRODUCT_NUMBER_CURRENT_UNIQUE_SQL = _gold_sql("""
SELECT product_number, count(*) AS duplicate_count FROM dim_products
WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1""")
CHECK_PRODUCTS_WITHOUT_CATEGORY_SQL = _gold_sql("""
SELECT product_number, category_id FROM dim_products WHERE category IS NULL""")
CHECK_FACT_ROW_INFLATION_SQL = _gold_sql("""
SELECT CAST(count(*) AS BIGINT) AS silver_rows, CAST(sum(n) AS BIGINT) AS fact_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS lines_multiplied
FROM (SELECT s.rid, count(*) AS n
      FROM (SELECT *, row_number() OVER () AS rid FROM silver_crm_sales_details) s
      LEFT JOIN dim_customers dc ON dc.customer_id = s.sls_cust_id
      LEFT JOIN dim_products dp
             ON upper(rtrim(dp.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
      GROUP BY s.rid)""")
CHECK_GENDER_CONFLICTS_SQL = _silver_sql("""
SELECT c.cst_gender AS crm_gender, a.gen AS erp_gender, count(*) AS pairs,
       coalesce(nullif(c.cst_gender, 'n/a'), nullif(a.gen, 'n/a'), 'n/a') AS resolved
FROM silver_crm_cust_info c
LEFT JOIN silver_erp_cust_az12 a ON upper(rtrim(a.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
GROUP BY 1, 2""")
PROFILE_RAW_CODE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*) AS rows "
    f"FROM {t} GROUP BY {c}" for t, c in CODED_COLUMNS)
QUARANTINE_INVALID_SALES_DATES_SQL = """
SELECT sls_ord_num, sls_prd_key, bad_columns FROM (
  SELECT sls_ord_num, sls_prd_key,
         concat_ws(',',
           CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
                 AND try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NULL
                THEN 'sls_order_dt' END,
           CASE WHEN sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
                 AND try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NULL
                THEN 'sls_ship_dt' END,
           CASE WHEN sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
                 AND try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NULL
                THEN 'sls_due_dt' END) AS bad_columns
  FROM crm_sales_details) WHERE bad_columns <> ''"""
CHECK_SALES_UNKNOWN_KEYS_SQL = _gold_sql("""
SELECT reason, lines FROM (
  SELECT count(*) FILTER (WHERE sls_cust_id IS NULL) AS "null customer id",
         count(*) FILTER (WHERE sls_cust_id IS NOT NULL AND NOT EXISTS
               (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id))
           AS "unknown customer id",
         count(*) FILTER (WHERE sls_prd_key IS NULL) AS "null product number",
         count(*) FILTER (WHERE sls_prd_key IS NOT NULL AND NOT EXISTS
               (SELECT 1 FROM dim_products p
                WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))))
           AS "unknown product number"
  FROM silver_crm_sales_details s)
UNPIVOT (lines FOR reason IN ("null customer id", "unknown customer id", "null product number",
                              "unknown product number"))""")
