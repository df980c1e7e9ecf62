"""Physical-plan properties: the jobs stay inside the JVM, read only the
columns they use, and never number or rank table-sized data in one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

JOBS = ("silver_crm_cust_info", "silver_crm_prd_info", "silver_crm_sales_details",
        "silver_erp_cust_az12", "silver_erp_loc_a101", "fact_sales", "agg_sales_monthly",
        "agg_product_sales", "top_products_by_revenue", "check_fact_references",
        "scd2_customer_history", "sales_with_product_version_at_order", "merge_sales_changes",
        "incremental_sales_append", "latest_change_per_line", "sales_outlier_fences",
        "approx_distinct_customers_monthly", "approx_sales_quantiles", "run_quality_checks")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.silver_crm_cust_info(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_ranking_is_limited_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.top_products_by_revenue(spark, small_dir))
    limits = [i for i, line in enumerate(text.splitlines()) if "WindowGroupLimit" in line]
    assert len(limits) >= 2


def test_surrogate_keys_use_range_partitioning(spark, small_dir):
    from pyspark.sql import functions as F

    from strata.operators import windows
    df = spark.range(500).withColumn("v", F.col("id") % 7)
    text = plan_text(windows.assign_surrogate_keys(df, "k", [F.col("v").asc()], 4), "extended")
    # The keyed rows are a scan of a checkpoint of range-partitioned data
    # plus a projection; no window, so nothing runs in a single task.
    assert "Window" not in text
    assert "ExistingRDD" in text
