"""Sketch-based and quantile statistics over clean sales lines.

All are grouped aggregates with mergeable partial states (HLL sketches,
quantile summaries, value counts), so each task summarises its rows before the
shuffle and a hot product or month adds no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.silver import SILVER_CTES

# Size of the distinct-count sketch: 2^14 buckets, a relative standard error
# of about 0.8%, so estimates stay far inside a 5% error bound.  Sketches of
# small groups stay in their sparse form, where counts are practically exact.
DISTINCT_LG_K = 14
# Accuracy of the quantile summaries: the rank error is about 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Interquartile fence multiplier.
FENCE_FACTOR = 1.5


def approx_distinct_customers_monthly(sales: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per order month: estimated distinct customers and the exact line count.

    Each task builds an HLL sketch per month from its rows; the shuffle moves
    sketches, not customer ids.
    """
    rows = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    sketch = F.hll_sketch_agg("sls_cust_id", lg_k)
    return (rows.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_customers"),
                 F.count(F.lit(1)).alias("lines")))


def approx_sales_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per order year: line count, approximate median and 90th percentile amount."""
    rows = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull())
    q = F.percentile_approx("sls_sales", [0.5, 0.9], accuracy)
    return (rows.groupBy(F.year("sls_order_dt").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
            .select("order_year", "lines", F.col("__q")[0].cast("int").alias("median_sales"),
                    F.col("__q")[1].cast("int").alias("p90_sales")))


def sales_outlier_fences(sales: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Lines whose amount lies outside their product's interquartile fences.

    Quartiles are exact, interpolated linearly at position p(n-1) of the
    sorted amounts.  They are found in the running row counts of each product's
    distinct amounts, a window that can spill, so a product with a tenth of the
    lines needs no more memory than others.  The fence table has one row per
    product.
    """
    rows = sales.filter(F.col("sls_sales").isNotNull() & F.col("sls_prd_key").isNotNull())
    product = Window.partitionBy("__pk")
    counts = (rows.groupBy(F.col("sls_prd_key").alias("__pk"), F.col("sls_sales").alias("__v"))
              .agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__upto", F.sum("__n").over(product.orderBy("__v")))
              .withColumn("__last", F.sum("__n").over(product) - 1))

    def quartile(share: float) -> Column:
        at = F.col("__last") * share
        low, high = (F.min(F.when(F.col("__upto") > edge, F.col("__v")))
                     for edge in (F.floor(at), F.ceil(at)))
        part = F.max(at - F.floor(at))
        return low * (1 - part) + high * part

    fences = (counts.groupBy("__pk").agg(quartile(0.25).alias("__q1"), quartile(0.75).alias("__q3"))
              .select("__pk",
                      (F.col("__q1") - factor * (F.col("__q3") - F.col("__q1")))
                      .alias("lower_fence"),
                      (F.col("__q3") + factor * (F.col("__q3") - F.col("__q1")))
                      .alias("upper_fence")))
    flagged = rows.join(fences, F.col("sls_prd_key") == F.col("__pk"), "inner").filter(
        (F.col("sls_sales") < F.col("lower_fence")) | (F.col("sls_sales") > F.col("upper_fence")))
    return flagged.select("sls_ord_num", "sls_prd_key", "sls_sales", "lower_fence", "upper_fence")


def approx_heavy_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product numbers holding at least ``share`` of all lines, with their counts.

    Counted exactly with a partially aggregated group-by, which satisfies any
    approximation bound.  The sales are scanned once: the per-key counts
    (one row per product, null included) are materialised, and the total is
    their sum; only that one number reaches the driver to set the threshold.
    """
    counts = (sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("__n"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    return counts.filter(F.col("sls_prd_key").isNotNull() &
                         (F.col("__n") >= F.lit(share * total))).select(
        "sls_prd_key", F.col("__n").cast("double").alias("lines"))


# --- equivalent SQL (DuckDB) -----------------------------------------------------------

SALES_OUTLIER_FENCES_SQL = f"""WITH {SILVER_CTES},
s AS (SELECT * FROM silver_crm_sales_details
      WHERE sls_sales IS NOT NULL AND sls_prd_key IS NOT NULL),
q AS (SELECT sls_prd_key, quantile_cont(sls_sales, 0.25) AS q1,
             quantile_cont(sls_sales, 0.75) AS q3 FROM s GROUP BY 1),
f AS (SELECT sls_prd_key, q1 - 1.5 * (q3 - q1) AS lower_fence,
             q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_sales, f.lower_fence, f.upper_fence
FROM s JOIN f USING (sls_prd_key)
WHERE s.sls_sales < f.lower_fence OR s.sls_sales > f.upper_fence"""
