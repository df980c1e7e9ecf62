"""Reports without a single SQL statement, checked against brute-force answers."""

from __future__ import annotations

import os
import tempfile

from strata import jobs
from strata.plans import warehouse
from strata.plans.frames import DEFAULT_AS_OF
from strata.sources.extracts import read_raw
from strata.sources.schemas import BRONZE, GOLD, SILVER, widths


def test_quality_check_counts_match_each_check(spark, small_dir):
    got = {r.check_name: (r.kind, r.rows, r.passed)
           for r in jobs.run_quality_checks(spark, small_dir).collect()}
    assert len(got) == 19
    for name, (kind, rows, passed) in got.items():
        assert rows == getattr(jobs, name)(spark, small_dir).count(), name
        assert kind == ("profile" if name.startswith("profile_") else "violation")
        assert passed == (None if kind == "profile" else rows == 0)


def test_text_widths_brute_force(spark, small_dir):
    src = tempfile.mkdtemp(prefix="strata-widths-")
    for t in BRONZE:
        df = read_raw(spark, small_dir, t)
        if t == "crm_prd_info":
            # Made-up product rows: a 60-character name fits bronze (255) but
            # not silver (50); a 12-character line code fits neither (10).
            extra = spark.createDataFrame(
                [(9001, "AB-CD-XY-0000001", "N" * 60, 1, "R" * 12, None, None),
                 (9002, "AB-CD-XY-0000002", "M" * 300, 1, "R", None, None)], df.schema)
            df = df.unionByName(extra)
        df.write.parquet(os.path.join(src, f"{t}.parquet"))
    got = {(r.layer, r.table_name, r.column_name): (r.width, r.over_width, r.max_length)
           for r in jobs.check_text_widths(spark, src).collect()}
    expected = {}
    unchecked = {t: b(read_raw(spark, src, t), DEFAULT_AS_OF, check_widths=False)
                 for t, b in warehouse.SILVER_BUILDS.items()}
    for layer, schemas, frames in (("bronze", BRONZE, {t: read_raw(spark, src, t)
                                                        for t in BRONZE}),
                                   ("silver", SILVER, unchecked)):
        for t, schema in schemas.items():
            rows = frames[t].collect()
            for col, width in widths(schema).items():
                lengths = [len(r[col]) for r in rows if r[col] is not None]
                over = [n for n in lengths if n > width]
                if over:
                    expected[(layer, t, col)] = (width, len(over), max(lengths))
    assert got == expected
    assert ("silver", "crm_prd_info", "prd_nm") in got and \
        ("bronze", "crm_prd_info", "prd_nm") in got


def test_published_views_list_their_columns(spark, small_dir):
    rows = jobs.publish_gold_views(spark, small_dir).collect()
    assert len(rows) == 30
    for table, schema in GOLD.items():
        listed = sorted((r.position, r.column_name, r.data_type) for r in rows
                        if r.view_name == f"gold.{table}")
        assert listed == [(i, f.name, f.dataType.simpleString())
                          for i, f in enumerate(schema.fields, start=1)]
