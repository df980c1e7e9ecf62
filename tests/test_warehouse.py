"""The stored warehouse: loads, log, views, reruns, failures and resumption."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows
from strata.plans import gold, silver, warehouse
from strata.plans.frames import DEFAULT_AS_OF
from strata.sources.extracts import raw_path
from strata.sources.schemas import LOAD_ORDER


def _fresh(spark, prefix="t_"):
    root = tempfile.mkdtemp(prefix="strata-wh-")
    return warehouse.init_warehouse(spark, root, prefix)


def _table_rows(wh, layer, table):
    return Counter(tuple(r) for r in warehouse.read_table(wh, layer, table).collect())


def test_run_stores_fifteen_tables_matching_the_builds(spark, small_dir):
    wh = _fresh(spark)
    summary = {(r.layer, r.table_name): r.rows
               for r in warehouse.warehouse_run(wh, small_dir, DEFAULT_AS_OF).collect()}
    assert len(summary) == 15
    for layer, table in warehouse.RUN_ORDER:
        assert warehouse.read_table(wh, layer, table).count() == summary[(layer, table)]
    # Stored silver and gold equal their SQL statements.
    assert_same_rows(warehouse.read_table(wh, "silver", "crm_cust_info"),
                     silver.SILVER_CRM_CUST_INFO_SQL, small_dir)
    assert_same_rows(warehouse.read_table(wh, "gold", "fact_sales"),
                     f"WITH {gold.GOLD_CTES}\nSELECT * FROM fact_sales", small_dir)
    # Published views read the stored tables.
    assert spark.table("t_gold.dim_products").count() == summary[("gold", "dim_products")]
    assert spark.table("t_silver.crm_prd_info").count() == summary[("silver", "crm_prd_info")]
    # Quality checks were stored with the run.
    history = spark.read.parquet(wh.check_history_path)
    assert history.select("check_name").distinct().count() == 19
    # A new handle on the same root finds the current tables through the log.
    reopened = warehouse.init_warehouse(spark, wh.root, "t_")
    assert reopened.locations == wh.locations


def test_declared_tables_are_empty_and_typed(spark):
    wh = _fresh(spark, "d_")
    warehouse.declare_tables(wh, "silver")
    df = warehouse.read_table(wh, "silver", "crm_prd_info")
    assert df.count() == 0 and "cat_id" in df.columns
    assert spark.table("d_silver.crm_prd_info").schema == df.schema


def test_rerun_is_idempotent(spark, small_dir):
    wh = _fresh(spark)
    first = sorted(tuple(r) for r in warehouse.warehouse_run(wh, small_dir, DEFAULT_AS_OF).collect())
    tables = {step: _table_rows(wh, *step) for step in warehouse.RUN_ORDER}
    second = sorted(tuple(r) for r in warehouse.warehouse_run(wh, small_dir, DEFAULT_AS_OF).collect())
    assert first == second
    for step in warehouse.RUN_ORDER:
        assert _table_rows(wh, *step) == tables[step], step


def test_failed_load_keeps_previous_table_and_logs(spark, small_dir):
    wh = _fresh(spark)
    run1 = warehouse.new_run_id()
    warehouse.load_bronze(wh, small_dir, run1)
    before = _table_rows(wh, "bronze", "erp_loc_a101")
    sources = {t: raw_path(small_dir, t) for t in LOAD_ORDER}
    sources["erp_loc_a101"] = os.path.join(wh.root, "absent.parquet")
    run2 = warehouse.new_run_id()
    with pytest.raises(Exception):
        warehouse.load_bronze(wh, sources, run2)
    assert _table_rows(wh, "bronze", "erp_loc_a101") == before
    assert spark.table("t_bronze.erp_loc_a101").count() == sum(before.values())
    log = warehouse.load_log(wh, run2).collect()
    statuses = {r.table_name: r.status for r in log}
    assert statuses["erp_loc_a101"] == "failed"
    assert "erp_px_cat_g1v2" not in statuses
    assert [r.error for r in log if r.status == "failed"][0]


def test_over_width_text_fails_the_load(spark, tmp_path):
    wh = _fresh(spark)
    src = str(tmp_path / "src")
    # Made-up category rows for the test; one subcategory is 51 characters long.
    rows = [("AA_BB", "Cat", "x" * 51, "Yes")]
    spark.createDataFrame(rows, "id string, cat string, subcat string, maintenance string") \
        .write.parquet(f"{src}/erp_px_cat_g1v2.parquet")
    with pytest.raises(Exception):
        warehouse._timed_load(wh, "r", "bronze", "erp_px_cat_g1v2", 6,
                              lambda: warehouse.bronze_source(spark, src, "erp_px_cat_g1v2"))


def test_resume_redoes_only_unfinished_tables(spark, small_dir):
    wh = _fresh(spark)
    run_id = warehouse.new_run_id()
    sources = {t: raw_path(small_dir, t) for t in LOAD_ORDER}
    sources["erp_loc_a101"] = os.path.join(wh.root, "not-arrived.parquet")
    with pytest.raises(Exception):
        warehouse.warehouse_run(wh, sources, DEFAULT_AS_OF, run_id)
    kept = warehouse.current_locations(wh)[("bronze", "crm_cust_info")]
    # Another run loads other customers before this one is taken up again.
    warehouse._timed_load(wh, "other", "bronze", "crm_cust_info", 1,
                          lambda: spark.read.parquet(kept).limit(3))
    summary = {(r.layer, r.table_name): r.rows
               for r in warehouse.resume_warehouse_run(wh, run_id, small_dir,
                                                        DEFAULT_AS_OF).collect()}
    assert len(summary) == 15
    assert warehouse.current_locations(wh)[("bronze", "crm_cust_info")] == kept
    loads = warehouse.load_log(wh, run_id).filter(F.col("status") == "success")
    per_table = {(r.layer, r.table_name): r["count"]
                 for r in loads.groupBy("layer", "table_name").count().collect()}
    assert all(n == 1 for n in per_table.values()) and len(per_table) == 15
    fresh = _fresh(spark, "u_")
    expected = {(r.layer, r.table_name): r.rows
                for r in warehouse.warehouse_run(fresh, small_dir, DEFAULT_AS_OF).collect()}
    assert summary == expected


def test_csv_extracts_bind_by_position_and_keep_padding(spark, tmp_path):
    path = tmp_path / "cat.csv"
    # Made-up extract for the test: an upper-case header, CRLF line ends,
    # padding and an empty field.
    path.write_bytes(b"ID,CAT,SUBCAT,MAINTENANCE\r\nAA_BB, Bikes,Road ,Yes\r\nCC_DD,Parts,,No")
    from strata.sources.extracts import read_extract
    from strata.sources.schemas import BRONZE
    rows = read_extract(spark, str(path), BRONZE["erp_px_cat_g1v2"]).collect()
    assert [tuple(r) for r in rows] == [("AA_BB", " Bikes", "Road ", "Yes"),
                                        ("CC_DD", "Parts", None, "No")]


def _loaded(spark, data_dir, prefix):
    wh = _fresh(spark, prefix)
    run_id = warehouse.new_run_id()
    warehouse.load_bronze(wh, data_dir, run_id)
    return wh, run_id


def test_versions_are_compressed_well(spark, tmp_path):
    wh = warehouse.init_warehouse(spark, str(tmp_path), "packed_")
    warehouse.full_refresh(wh, "bronze", "numbers", spark.range(10), "run")
    files = [f.name for f in (tmp_path / "bronze" / "numbers").rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_lenient_silver_sales_quarantines_invalid_dates(spark, small_dir, tmp_path):
    from strata.sources.extracts import read_raw
    src = str(tmp_path / "raw")
    for t in LOAD_ORDER:
        df = read_raw(spark, small_dir, t)
        if t == "crm_sales_details":
            # A made-up line with a date that does not exist.
            bad = spark.createDataFrame(
                [("SO-BAD", "PN-X", 1, 20240231, 20240301, 20240305, 10, 1, 10)], df.schema)
            df = df.unionByName(bad)
        df.write.parquet(f"{src}/{t}.parquet")
    wh = _fresh(spark, "q_")
    run_id = warehouse.new_run_id()
    warehouse.load_bronze(wh, src, run_id)
    with pytest.raises(Exception):
        warehouse.load_silver(wh, DEFAULT_AS_OF, run_id)
    out = {r.table_name: r.rows for r in
           warehouse.load_silver_sales_quarantining_dates(wh, DEFAULT_AS_OF, run_id)
           .collect()}
    assert out["quarantine_sales_dates"] == 1
    q = warehouse.read_table(wh, "silver", "quarantine_sales_dates").first()
    assert (q.sls_ord_num, q.bad_columns) == ("SO-BAD", "sls_order_dt")
    row = warehouse.read_table(wh, "silver", "crm_sales_details") \
        .filter(F.col("sls_ord_num") == "SO-BAD").first()
    assert row.sls_order_dt is None and row.sls_ship_dt is not None


def test_csv_extracts_load_like_parquet(spark, small_dir, tmp_path):
    from strata.sources.extracts import read_raw
    sources = {}
    for t in LOAD_ORDER:
        folder = str(tmp_path / f"{t}_csv")
        (read_raw(spark, small_dir, t).coalesce(1).write
         .options(header=True, quote="", emptyValue="", ignoreLeadingWhiteSpace=False,
                  ignoreTrailingWhiteSpace=False, dateFormat="yyyy-MM-dd")
         .csv(folder))
        sources[t] = folder
    wh = _fresh(spark, "v_")
    got = {r.table_name: r.rows_loaded for r in
           warehouse.load_bronze(wh, sources, warehouse.new_run_id(), fmt="csv").collect()}
    for t in LOAD_ORDER:
        raw = read_raw(spark, small_dir, t)
        assert got[t] == raw.count()
        # An empty text field reads back as null; padding survives.
        expected = Counter(tuple(None if v == "" else v for v in r) for r in raw.collect())
        assert _table_rows(wh, "bronze", t) == expected, t


def test_gold_views_switch_only_after_all_three_are_stored(spark, small_dir):
    wh = _fresh(spark, "s_")
    run_id = warehouse.new_run_id()
    warehouse.load_bronze(wh, small_dir, run_id)
    warehouse.load_silver(wh, DEFAULT_AS_OF, run_id)
    warehouse.load_gold(wh, run_id)
    before = {t: spark.sql(f"SHOW CREATE TABLE s_gold.{t}").first()[0]
              for t in ("dim_customers", "fact_sales")}
    calls = []
    original = warehouse.publish_view

    def spy(w, layer, table, location, columns=None):
        calls.append((layer, table, dict(w.locations).get(("gold", "fact_sales"))))
        return original(w, layer, table, location, columns)

    warehouse.publish_view = spy
    try:
        warehouse.load_gold(wh, warehouse.new_run_id())
    finally:
        warehouse.publish_view = original
    gold_calls = [c for c in calls if c[0] == "gold"]
    assert [c[1] for c in gold_calls] == ["dim_customers", "dim_products", "fact_sales"]
    # Every view was repointed after the new fact had been stored.
    assert len({c[2] for c in gold_calls}) == 1
    after = {t: spark.sql(f"SHOW CREATE TABLE s_gold.{t}").first()[0]
             for t in ("dim_customers", "fact_sales")}
    assert all(before[t] != after[t] for t in before)


def test_failed_fact_leaves_the_old_dimensions_and_fact_together(spark, small_dir, monkeypatch):
    wh = _fresh(spark, "f_")
    warehouse.warehouse_run(wh, small_dir, DEFAULT_AS_OF)
    before = dict(wh.locations)

    def fail(*args):
        raise RuntimeError("no fact")

    monkeypatch.setattr(gold, "fact_sales", fail)
    with pytest.raises(RuntimeError):
        warehouse.load_gold(wh, warehouse.new_run_id())
    assert wh.locations == before
    assert warehouse.init_warehouse(spark, wh.root, "f_").locations == before
