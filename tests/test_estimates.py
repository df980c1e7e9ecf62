"""Approximate statistics checked against exact answers computed with DuckDB."""

from __future__ import annotations

from sqlcheck import duck
from strata import jobs
from strata.plans.silver import SILVER_CTES

SALES = f"WITH {SILVER_CTES}\n"


def test_distinct_customers_within_five_percent(spark, small_dir, odd_dir):
    for data in (small_dir, odd_dir):
        got = {r.order_month: (r.distinct_customers, r.lines)
               for r in jobs.approx_distinct_customers_monthly(spark, data).collect()}
        exact = duck(data).execute(SALES + """
            SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(DISTINCT sls_cust_id),
                   count(*)
            FROM silver_crm_sales_details
            WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1""").fetchall()
        assert len(got) == len(exact)
        for month, distinct, lines in exact:
            est, n = got[month]
            assert n == lines
            assert abs(est - distinct) <= 0.05 * distinct


def test_quantiles_within_rank_bounds(spark, small_dir):
    got = {r.order_year: r for r in jobs.approx_sales_quantiles(spark, small_dir).collect()}
    con = duck(small_dir)
    values = con.execute(SALES + """
        SELECT CAST(year(sls_order_dt) AS INTEGER), sls_sales FROM silver_crm_sales_details
        WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL""").fetchall()
    by_year: dict[int, list[int]] = {}
    for y, v in values:
        by_year.setdefault(y, []).append(v)
    assert set(by_year) == set(got)
    for year, vals in by_year.items():
        n = len(vals)
        assert got[year].lines == n
        for q, v in ((0.5, got[year].median_sales), (0.9, got[year].p90_sales)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_products_bounds(spark, small_dir, odd_dir):
    for data in (small_dir, odd_dir):
        got = {r.sls_prd_key: r.lines for r in jobs.approx_heavy_products(spark, data).collect()}
        con = duck(data)
        n = con.execute(SALES + "SELECT count(*) FROM silver_crm_sales_details").fetchone()[0]
        counts = dict(con.execute(SALES + """
            SELECT sls_prd_key, count(*) FROM silver_crm_sales_details
            WHERE sls_prd_key IS NOT NULL GROUP BY 1""").fetchall())
        for key, c in counts.items():
            if c >= 0.01 * n:
                assert key in got
            if c < 0.009 * n:
                assert key not in got
        for key, est in got.items():
            assert abs(est - counts[key]) <= 0.001 * n
