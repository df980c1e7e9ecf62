"""DuckDB views over the raw tables and a multiset comparison of a DataFrame
with the equivalent SQL statement of its result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
              "erp_loc_a101", "erp_px_cat_g1v2", "crm_sales_changes")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, data_dir: str, ignore: tuple[str, ...] = ()) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    con = duck(data_dir)
    rel = con.execute(sql)
    exp_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == exp_cols, (df.columns, exp_cols)
    keep = [i for i, c in enumerate(exp_cols) if c not in ignore]
    got = _rows(tuple(r[i] for i in keep) for r in df.collect())
    exp = _rows(tuple(r[i] for i in keep) for r in expected)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(exp.values())}; "
                             f"missing {missing}; extra {extra}")
