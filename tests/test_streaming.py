"""Streaming change-feed jobs on small made-up feeds with copies, late rows and a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.sources.schemas import SALES_CHANGES
from strata.streaming import changes as streams

T0 = dt.datetime(2026, 1, 10, 12, 0, 0)


def _row(cid, hours, op, order, qty, sales=None):
    # Made-up change rows for the test.
    return (cid, T0 + dt.timedelta(hours=hours), op, order, "PN-1", 7, 20260101, 20260105,
            20260110, sales, qty, 10)


# Change times are deliberately out of order: an update 20 hours before the
# first change arrives in the third file, and the fifth file carries changes
# from weeks earlier than everything before it.
FILES = [
    [_row(1, 0, "I", "O1", 1, 10), _row(2, 1, "U", "O1", 2, 20), _row(3, 2, "X", "O2", 1)],
    [_row(2, 1, "U", "O1", 2, 20), _row(4, 30, "i", "O3", 1, 5), _row(5, 31, None, "O3", 1)],
    # Late: an older update to O1 arrives after a newer one; and a copy of id 1.
    [_row(6, -20, "U", "O1", 9, 90), _row(1, 0, "I", "O1", 1, 10), _row(7, 50, "D", "O3", None)],
    [_row(8, 70, "I ", "O4", 3, 30), _row(9, 71, "u", "O4", 4, 40)],
    [_row(10, -500, "I", "O5", 1, 7), _row(4, 30, "i", "O3", 1, 5)],
]


def _write(spark, folder, files):
    for rows in files:
        spark.createDataFrame(rows, SALES_CHANGES).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_deduplicates_and_survives_restart(spark, tmp_path):
    src, out, bad, ckpt = (str(tmp_path / x) for x in ("src", "out", "bad", "ckpt"))
    for part in (FILES[:2], FILES[2:]):
        _write(spark, src, part)
        streams.ingest_sales_changes(streams.change_stream(spark, src), out, bad,
                                     ckpt).awaitTermination()
    got = sorted((r.change_id, r.change_op) for r in streams.read_ingested(spark, out).collect())
    assert got == [(1, "I"), (2, "U"), (4, "I"), (6, "U"), (7, "D"), (8, "I"), (9, "U"),
                   (10, "I")]
    assert sorted((r.change_id, r.reason) for r in spark.read.parquet(bad).collect()) == \
        [(3, "unknown op"), (5, "missing op")]


def test_a_batch_adds_one_small_file_to_each_day(spark, tmp_path):
    out, key = str(tmp_path / "out"), "spark.sql.adaptive.coalescePartitions.enabled"
    rows = spark.createDataFrame([_row(i, 24 * (i % 3), "I", f"O{i}", 1) for i in range(90)],
                                 SALES_CHANGES)
    streams._ensure_table(spark, out, streams.INGESTED)
    spark.conf.set(key, "false")
    try:
        streams.append_new_changes(rows, out, streams.INGESTED)
    finally:
        spark.conf.set(key, "true")
    assert len(list((tmp_path / "out").glob("change_date=*/*.parquet"))) == 3
    assert streams.read_ingested(spark, out).count() == 90


def test_daily_totals_count_late_rows_once(spark, tmp_path):
    src, out, bad, ckpt = (str(tmp_path / x) for x in ("src", "out", "bad", "ckpt"))
    results, ckpt2 = str(tmp_path / "daily"), str(tmp_path / "ckpt2")
    for part in (FILES[:2], FILES[2:]):
        _write(spark, src, part)
        streams.ingest_sales_changes(streams.change_stream(spark, src), out, bad,
                                     ckpt).awaitTermination()
        ingested = spark.readStream.schema(streams.INGESTED).parquet(out)
        streams.daily_change_totals(ingested, results, ckpt2).awaitTermination()
    got = {r.change_date: (r.inserts, r.updates, r.deletes, r.inserted_sales)
           for r in streams.read_daily_totals(spark, results).collect()}
    assert got == {dt.date(2025, 12, 20): (1, 0, 0, 7),
                   dt.date(2026, 1, 9): (0, 1, 0, None),
                   dt.date(2026, 1, 10): (1, 1, 0, 10),
                   dt.date(2026, 1, 11): (1, 0, 0, 5),
                   dt.date(2026, 1, 12): (0, 0, 1, None),
                   dt.date(2026, 1, 13): (1, 1, 0, 30)}


def _base(spark):
    return spark.createDataFrame(
        [("O1", "PN-1", 7, 20251201, 20251205, 20251210, 5, 1, 5),
         ("O3", "PN-1", 7, 20251201, 20251205, 20251210, 5, 1, 5),
         ("O9", "PN-1", 7, 20251201, 20251205, 20251210, 5, 1, 5)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
