"""Quality checks on small tables with planted faults, against hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import checks, estimates, gold
from strata.sources.extracts import bind_by_position
from strata.sources.schemas import BRONZE


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_product_faults_are_reported(spark):
    products = spark.createDataFrame(
        [(1, "Frame", 5), (1, " Frame", 0), (2, "Wheel ", -3), (None, None, None), (3, "Bell", 9)],
        "prd_id long, prd_nm string, prd_cost int")
    assert rows(checks.check_product_pk(products)) == [(1, 2), (None, 1)]
    assert rows(checks.check_product_name_spaces(products)) == [(" Frame",), ("Wheel ",)]
    assert rows(checks.check_product_cost(products)) == [(-3,), (None,)]


@pytest.mark.parametrize("check, key", [(checks.check_customer_key_unique, "customer_key"),
                                        (checks.check_product_key_unique, "product_key")])
def test_repeated_surrogate_keys_are_reported(spark, check, key):
    dimension = spark.createDataFrame([(1,), (2,), (2,), (2,), (3,), (None,)], f"{key} long")
    assert rows(check(dimension)) == [(2, 3)]


def test_gender_pairs_multiply_repeated_keys(spark):
    customers = spark.createDataFrame(
        [("A", "Male")] * 3 + [("B", "Female"), (None, "n/a")], "cst_key string, cst_gender string")
    demographics = spark.createDataFrame(
        [("A", "Male"), ("A", "Male"), ("A", "Female"), ("B", None)], "cid string, gen string")
    found = {(r["crm_gender"], r["erp_gender"], r["pairs"])
             for r in checks.check_gender_conflicts(customers, demographics).collect()}
    assert found == {("Male", "Male", 6), ("Male", "Female", 3), ("Female", None, 1),
                     ("n/a", None, 1)}


def test_total_is_reconciled_by_what_was_repaired(spark):
    raw = spark.createDataFrame(
        [(10, 2, 5), (None, 2, 4), (-6, 3, 2), (0, None, 2), (9, 2, 4), (None, None, 1)],
        "sls_sales int, sls_quantity int, sls_price int")  # clean: 10, 8, 6, null, 8, null
    fact = spark.createDataFrame([(10,), (10,), (8,), (6,), (None,), (8,), (None,)], "sales int")
    assert rows(checks.reconcile_sales_total(raw, fact)) == [
        (1, "raw total", 6, 13), (2, "missing amount", 1, 8), (3, "non-positive amount", 2, 12),
        (4, "inconsistent amount", 1, -1), (5, "clean total", 6, 32),
        (6, "repeated dimension rows", 1, 10), (7, "fact total", 7, 42)]
    none = checks.reconcile_sales_total(raw.limit(0), fact.limit(0))
    assert {(r["lines"], r["amount"]) for r in none.collect()} == {(0, 0)}


def test_fences_of_interpolated_quartiles(spark):
    sales = spark.createDataFrame(
        [("O", "P", amount) for amount in (1, 2, 3, 4, 5, 100)] + [("O", "Q", 7), ("O", "Q", None)],
        "sls_ord_num string, sls_prd_key string, sls_sales int")
    # Quartiles 2.25 and 4.75.
    assert rows(estimates.sales_outlier_fences(sales, 1.5)) == [("O", "P", 100, -1.5, 8.5)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_that_do_not_convert_fail_in_any_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("A", "1990-01-31", "M"), ("B", None, None)],
                                     "a string, b string, c string")
        schema = BRONZE["erp_cust_az12"]
        assert [str(r[1]) for r in bind_by_position(good, schema).orderBy("cid").collect()] == [
            "1990-01-31", "None"]
        bad = spark.createDataFrame([("A", "soon", "M")], good.schema)
        with pytest.raises(Exception, match="soon"):
            bind_by_position(bad, schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_recreated_layer_is_empty_and_the_rest_is_kept(spark, small_dir):
    found = jobs.declare_tables(spark, small_dir).collect()
    counts = {(r["layer"], r["table_name"]): r["table_rows"] for r in found}
    assert len(counts) == 12
    assert all((n == 0) == (layer == "silver") for (layer, _), n in counts.items())
    widths = {(r["layer"], r["column_name"]): r["width"] for r in found}
    assert widths["bronze", "prd_nm"] == 255 and widths["silver", "prd_nm"] == 50
    assert widths["silver", "prd_cost"] is None


def test_date_faults_are_reported(spark):
    products = spark.sql("""SELECT * FROM VALUES (1L, DATE'2020-05-01', DATE'2020-04-30'),
        (2L, DATE'2020-05-01', DATE'2020-05-01'), (3L, DATE'2020-05-01', NULL)
        AS t(prd_id, prd_start_dt, prd_end_dt)""")
    assert [r["prd_id"] for r in checks.check_product_date_order(products).collect()] == [1]
    sales = spark.sql("""SELECT * FROM VALUES
        ('A', DATE'2020-05-02', DATE'2020-05-01', DATE'2020-05-09'),
        ('B', DATE'2020-05-02', DATE'2020-05-03', DATE'2020-05-01'),
        ('C', DATE'2020-05-02', DATE'2020-05-02', DATE'2020-05-02'),
        ('D', NULL, DATE'2020-05-02', DATE'2020-05-02')
        AS t(sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt)""")
    found = checks.check_sales_date_order(sales).collect()
    assert sorted(r["sls_ord_num"] for r in found) == ["A", "B"]


def test_repeated_and_missing_dimension_rows_show_in_the_customer_rows(spark):
    people = spark.sql("""SELECT 1L AS cst_id, 'CX1' AS cst_key, 'Ann' AS cst_firstname,
        'Lee' AS cst_lastname, 'Single' AS cst_marital_status, 'n/a' AS cst_gender,
        DATE'2020-01-01' AS cst_create_date
        UNION ALL SELECT 2L, 'CX2', 'Bo', 'Ray', 'n/a', 'Male', NULL""")
    erp = spark.sql("""SELECT * FROM VALUES ('CX1', DATE'1990-01-01', 'Female'),
        ('cx1 ', DATE'1991-01-01', 'Male'), ('CX2', NULL, 'Female') AS t(cid, bdate, gen)""")
    places = spark.sql("SELECT 'CX1' AS cid, 'France' AS cntry")
    found = {(r["customer_id"], r["gender"], str(r["birthdate"]), r["country"])
             for r in gold.customer_rows(people, erp, places).collect()}
    assert found == {(1, "Female", "1990-01-01", "France"), (1, "Male", "1991-01-01", "France"),
                     (2, "Male", "None", None)}


def test_customer_faults_are_reported(spark):
    customers = spark.createDataFrame(
        [(1, "C1"), (1, "C1 "), (2, " C2"), (3, None), (None, "C4")], "cst_id long, cst_key string")
    assert rows(checks.check_customer_pk(customers)) == [(1, 2), (None, 1)]
    assert rows(checks.check_customer_number_spaces(customers)) == [(" C2",), ("C1 ",)]


@pytest.mark.parametrize("profile, column", [
    (checks.profile_marital_status, "cst_marital_status"), (checks.profile_product_line, "prd_line"),
    (checks.profile_gender, "gen"), (checks.profile_country, "cntry"),
    (checks.profile_maintenance, "maintenance")])
def test_profiles_list_each_value_once_null_included(spark, profile, column):
    table = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("a ",), (None,), ("",)],
                                  f"{column} string")
    found = [tuple(row) for row in profile(table).collect()]
    assert len(found) == 5 and set(found) == {(None,), ("",), ("a",), ("a ",), ("b",)}
    if profile is checks.profile_country:
        assert found == [(None,), ("",), ("a",), ("a ",), ("b",)]


def test_raw_due_dates_out_of_range_are_reported(spark):
    due = [20200131, 0, -5, 2020013, 202001310, 18991231, 19000101, 20500101, 20500102, None]
    sales = spark.createDataFrame([(day,) for day in due], "sls_due_dt int")
    assert rows(checks.check_raw_due_dates(sales)) == [
        (-5,), (18991231,), (2020013,), (202001310,), (20500102,), (None,)]


def test_inconsistent_amounts_are_reported_once_in_order(spark):
    sales = spark.createDataFrame(
        [(10, 2, 5), (9, 2, 5), (9, 2, 5), (None, 1, 1), (1, None, 1), (1, 1, None), (0, 0, 3),
         (4, -2, -2)], "sls_sales int, sls_quantity int, sls_price int")
    assert [tuple(row) for row in checks.check_sales_consistency(sales).collect()] == [
        (None, 1, 1), (0, 0, 3), (1, None, 1), (1, 1, None), (4, -2, -2), (9, 2, 5)]


def test_impossible_birthdates_are_reported_once(spark):
    people = spark.sql("""SELECT * FROM VALUES (DATE'1923-12-31'), (DATE'1923-12-31'),
        (DATE'1924-01-01'), (DATE'2026-06-30'), (DATE'2026-07-01'), (NULL) AS t(bdate)""")
    found = checks.check_birthdate_range(people, dt.datetime(2026, 6, 30, 12))
    assert rows(found) == [(dt.date(1923, 12, 31),), (dt.date(2026, 7, 1),)]


def test_padded_categories_are_reported(spark):
    categories = spark.createDataFrame(
        [("A", "Bikes", "Road", "Yes"), ("B", " Bikes", "Road", "Yes"), ("C", "Bikes", "Road ", None),
         ("D", None, "Road", "No "), ("E", None, None, None)],
        "id string, cat string, subcat string, maintenance string")
    assert [row[0] for row in rows(checks.check_category_spaces(categories))] == ["B", "C", "D"]


def test_products_of_unknown_categories_are_kept_and_lines_without_one_reported(spark):
    versions = spark.sql("""SELECT * FROM VALUES
        (1L, 'P2', 'Bell', 'AC_BE', 3, 'Road', DATE'2020-01-01', CAST(NULL AS DATE)),
        (2L, 'P1', 'Frame', 'XX_XX', 9, 'n/a', DATE'2021-01-01', NULL),
        (3L, 'P1', 'Frame', 'AC_BE', 8, 'n/a', DATE'2020-01-01', DATE'2020-12-31')
        AS t(prd_id, prd_key, prd_nm, cat_id, prd_cost, prd_line, prd_start_dt, prd_end_dt)""")
    categories = spark.sql("SELECT 'ac_be ' id, 'Accessories' cat, 'Bells' subcat, 'No' maintenance")
    products = gold.dim_products(versions, categories).cache()
    assert {(r["product_key"], r["product_number"], r["product_id"], r["category"], r["maintenance"])
            for r in products.collect()} == {(1, "P1", 2, None, None),
                                             (2, "P2", 1, "Accessories", "No")}
    customers = spark.sql(f"SELECT 7L AS customer_key, {_nulls(checks.CUSTOMER_COLUMNS)}")
    fact = spark.sql("SELECT * FROM VALUES ('A', 1L, 7L), ('B', 2L, 8L), ('C', 3L, 7L), ('D', NULL, 7L)"
                     " AS t(order_number, product_key, customer_key)")
    for column in set(checks.FACT_COLUMNS) - set(fact.columns):
        fact = fact.withColumn(column, F.lit(0))
    found = checks.check_fact_references(fact, customers, products).collect()
    assert {(r["order_number"], r["dim_customer_key"], r["dim_product_key"]) for r in found} == {
        ("B", None, 2), ("C", 7, None), ("D", 7, None)}


def _nulls(columns) -> str:
    return ", ".join(f"CAST(NULL AS STRING) AS {column}" for column in columns)
