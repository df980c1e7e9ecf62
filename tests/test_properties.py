"""Properties of whole jobs on the small and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from strata import jobs


def test_history_ranges_are_contiguous(spark, small_dir, odd_dir):
    for data in (small_dir, odd_dir):
        ranges: dict[int, set] = {}
        for r in jobs.scd2_customer_history(spark, data).collect():
            ranges.setdefault(r.cst_id, set()).add((r.valid_from, r.valid_to, r.is_current))
        for cst_id, spans in ranges.items():
            ordered = sorted(spans)
            for (start, end, current), (next_start, _, _) in zip(ordered, ordered[1:]):
                assert end == next_start - dt.timedelta(days=1), cst_id
                assert not current
            last = ordered[-1]
            assert last[1] is None and last[2] is True


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({name: Counter(tuple(r) for r in
                                          getattr(jobs, name)(spark, small_dir).collect())
                            for name in ("dim_customers", "fact_sales", "agg_product_sales",
                                         "merge_sales_changes")})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
