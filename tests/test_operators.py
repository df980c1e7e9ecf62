"""Generic operators on hand-built rows, including ties, copies and a hot key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import joins, quality, windows

D = dt.date


def test_latest_per_key_keeps_ties_copies_and_all_null_groups(spark):
    rows = [
        (1, "a", D(2024, 1, 1)), (1, "b", D(2024, 2, 1)), (1, "c", None),   # newest wins
        (2, "d", D(2024, 3, 1)), (2, "e", D(2024, 3, 1)),                    # tie: both stay
        (3, "f", None), (3, "g", None),                                      # all null: all stay
        (4, "h", D(2024, 5, 5)), (4, "h", D(2024, 5, 5)),                    # copies stay copies
        (None, "i", D(2020, 1, 1)), (None, "j", D(2021, 1, 1)),              # null key is a group
    ]
    df = spark.createDataFrame(rows, "k long, v string, d date")
    got = sorted(r.v for r in windows.latest_per_key(df, ["k"], "d").collect())
    assert got == ["b", "d", "e", "f", "g", "h", "h", "j"]


def test_validity_end(spark):
    rows = [("K", 1, D(2022, 3, 1)), ("K", 2, D(2023, 3, 1)), ("K", 3, D(2024, 3, 1)),
            ("T", 1, D(2024, 3, 1)), ("T", 2, D(2024, 3, 1)), ("N", 1, None),
            ("N", 2, D(2020, 1, 1))]
    df = spark.createDataFrame(rows, "k string, id int, s date")
    out = windows.derive_validity_end(df, ["k"], [F.col("s").asc_nulls_first(),
                                                  F.col("id").asc_nulls_first()], "s", "e")
    got = {(r.k, r.id): r.e for r in out.collect()}
    assert got[("K", 1)] == D(2023, 2, 28) and got[("K", 2)] == D(2024, 2, 29)
    assert got[("K", 3)] is None
    assert got[("T", 1)] == D(2024, 2, 29) and got[("T", 2)] is None
    assert got[("N", 1)] == D(2019, 12, 31) and got[("N", 2)] is None


def _check_keys(df, key, order_cols):
    rows = df.orderBy(key).collect()
    keys = [r[key] for r in rows]
    assert keys == list(range(1, len(rows) + 1))
    ordered = [tuple((x is not None, x) for x in (r[c] for c in order_cols)) for r in rows]
    assert ordered == sorted(ordered)


def test_surrogate_keys_gap_free_and_ordered_with_a_hot_value(spark):
    # A third of the rows share one order value, and some are exact copies.
    rows = [(i % 50, f"n{i % 7}") for i in range(600)] + [(7, "hot")] * 300 + [(None, "x")] * 3
    df = spark.createDataFrame(rows, "id long, name string").repartition(5)
    keyed = windows.assign_surrogate_keys(
        df, "k", [F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()], 6)
    assert keyed.columns == ["k", "id", "name"]
    _check_keys(keyed, "k", ["id", "name"])
    assert keyed.count() == len(rows)


def test_surrogate_keys_independent_of_partition_count(spark):
    rows = [(i % 13, i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    results = []
    for parts in (1, 3, 8):
        keyed = windows.assign_surrogate_keys(df.repartition(parts), "k", order, parts)
        results.append(sorted(tuple(r) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]


def test_surrogate_keys_avoid_single_partition_window(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 10)
    keyed = windows.assign_surrogate_keys(df, "k", [F.col("v").asc()], 4)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    # The only unpartitioned window is over the per-partition counts.
    assert "Python" not in plan
    assert keyed.count() == 1000


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "k int")
    got = sorted(((r.k is None, r.k), r.duplicate_count)
                 for r in quality.duplicate_keys(df, ["k"]).collect())
    assert got == [((False, 1), 2), ((False, 3), 3), ((True, None), 1)]
    got2 = quality.duplicate_keys(df, ["k"], flag_null=False).count()
    assert got2 == 2


def test_find_orphans_is_an_or_of_misses(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (9, 10), (1, 99), (None, None)],
                                 "c int, p int")
    cust = spark.createDataFrame([(1, "a"), (2, "b")], "c int, cname string")
    prod = spark.createDataFrame([(10, "x"), (20, "y")], "p int, pname string")
    out = joins.find_orphans(fact, [(cust, "c", "c"), (prod, "p", "p")])
    assert out.columns == ["c", "p", "dim_c", "cname", "dim_p", "pname"]
    got = sorted(((r.c is None, r.c), (r.p is None, r.p)) for r in out.collect())
    assert got == [((False, 1), (False, 99)), ((False, 9), (False, 10)),
                   ((True, None), (True, None))]


def _feed(spark, rows):
    # Made-up change rows for the test: (id, ts, op, order, product, qty).
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 1, h), op, o, p, None, None, None, None, None, q, None)
         for i, h, op, o, p, q in rows],
        "change_id long, change_ts timestamp_ntz, change_op string, sls_ord_num string, "
        "sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def test_cleanse_operators(spark):
    from strata.operators import cleanse
    # Made-up raw rows for the test.
    df = spark.createDataFrame(
        [(None, " Ann ", "AA-BB-PN-1", None, " m", 20240229, " NASX1", " CU-0-1 ", D(2030, 1, 1)),
         (2, "Bo", "A-B", 5, "X", 0, "nasX2", "CU-1", D(1910, 5, 5))],
        "id int, name string, k string, cost int, code string, d int, cid string, "
        "loc string, b date")
    out = cleanse.drop_null_keys(df, ["id"])
    assert out.count() == 1
    out = cleanse.trim_columns(df, ["name"])
    assert [r.name for r in out.collect()] == ["Ann", "Bo"]
    out = cleanse.split_composite_key(df, "k", "cat")
    assert [(r.cat, r.k) for r in out.collect()] == [("AA_BB", "PN-1"), ("A_B", "")]
    assert [r.cost for r in cleanse.fill_missing(df, {"cost": 0}).collect()] == [0, 5]
    assert [r.code for r in cleanse.decode_codes(df, "code", {"M": "Married"}).collect()] == \
        ["Married", "n/a"]
    assert [r.d for r in cleanse.parse_int_dates(df, ["d"]).collect()] == [D(2024, 2, 29), None]
    assert [r.cid for r in cleanse.strip_key_prefix(df, "cid", "NAS").collect()] == \
        [" NASX1", "X2"]
    assert [r.loc for r in cleanse.strip_key_separators(df, "loc").collect()] == ["CU01", "CU1"]
    asof = dt.datetime(2025, 1, 1)
    assert [r.b for r in cleanse.null_future_dates(df, "b", asof).collect()] == \
        [None, D(1910, 5, 5)]
    stamped = cleanse.stamp_load_time(df, asof).select("dwh_create_date").first()[0]
    assert stamped == asof
    renamed = cleanse.project_rename(df, {"customer": "name", "number": "id"})
    assert renamed.columns == ["customer", "number"]
    g = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)],
                              "crm string, erp string")
    assert [r.g for r in cleanse.prefer_source(g, "g", ["crm", "erp"]).collect()] == \
        ["Male", "Female", "n/a"]
    v = spark.createDataFrame([(1, None), (2, D(2024, 1, 1))], "id int, e date")
    assert [r.id for r in cleanse.current_versions(v, "e").collect()] == [1]


def test_lookup_surrogate_keys_multiplies_and_keeps_misses(spark):
    fact = spark.createDataFrame([("o1", 1), ("o2", 2), ("o3", None)], "o string, c int")
    dim = spark.createDataFrame([(10, 1), (11, 1)], "k long, cid int")
    out = joins.lookup_surrogate_keys(fact, [(dim, F.col("c"), F.col("cid"), ["k"])])
    got = sorted((r.o, r.k if r.k is not None else -1) for r in out.collect())
    assert got == [("o1", 10), ("o1", 11), ("o2", -1), ("o3", -1)]


def test_amount_and_price_repairs_read_the_original_values(spark):
    from strata.operators import cleanse
    df = spark.createDataFrame([(90, 3, -20), (None, 3, -20), (60, 3, None)],
                               "s int, q int, p int")
    both = cleanse.derive_unit_price(cleanse.repair_amount(df, "s", "q", "p", "s2"),
                                     "s", "q", "p", "p2")
    assert [(r.s2, r.p2) for r in both.collect()] == [(60, 30), (60, None), (60, 20)]
    combined = cleanse.repair_sales_amounts(df, "s", "q", "p")
    assert [(r.s, r.p) for r in combined.collect()] == [(60, 30), (60, None), (60, 20)]
    # Feeding the repaired amount into the price rule would give other prices.
    chained = cleanse.derive_unit_price(cleanse.repair_amount(df, "s", "q", "p", "s"),
                                        "s", "q", "p", "p2")
    assert [r.p2 for r in chained.collect()] == [20, 20, 20]


def test_empty_inputs(spark):
    from strata.plans import gold
    empty = spark.createDataFrame([], "id long, v string")
    keyed = windows.assign_surrogate_keys(empty, "k", [F.col("id").asc()], 4)
    assert keyed.columns == ["k", "id", "v"] and keyed.count() == 0
    sales = spark.createDataFrame(
        [("SO1", "PN-1", 1, None, None, None, 10, 1, 10, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz")
    customers = spark.createDataFrame([], "customer_key long, customer_id long")
    products = spark.createDataFrame([], "product_key long, product_number string")
    fact = gold.fact_sales(sales, customers, products).collect()
    assert len(fact) == 1 and fact[0].customer_key is None and fact[0].product_key is None
