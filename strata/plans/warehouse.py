"""The stored warehouse: layer loads, load log, published views, and runs.

Layout under the warehouse root::

    <root>/<layer>/<table>/v=<run id>-<stamp>/   one folder per table load
    <root>/_meta/load_log/                       append-only load log
    <root>/_meta/switches/                       tables that were replaced together
    <root>/_meta/check_history/                  append-only check results

A full refresh writes a new version folder and only then repoints the
table's catalog view (``CREATE OR REPLACE VIEW``, a single catalog change),
so a failed write leaves the previous version readable and readers never see
a missing table.  The load log row written after each success is the durable
record of the current version: a new session re-registers the views from it,
and a resumed run reads from it which tables its run already finished.

Tables that refer to each other (the gold dimensions and the fact) are stored
first and then replaced together, by one row of the switches table. Until it
is written, every reader and every new session sees the old ones.

A load keeps old versions; ``strata.plans.upkeep`` removes those that nobody
needs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from strata.plans import analytics, checks, feed, gold, history, silver
from strata.plans.silver import SILVER_BUILDS
from strata.sources.extracts import enforce_widths, raw_path, read_extract
from strata.sources.schemas import (
    BRONZE,
    CHECK_HISTORY,
    GOLD,
    GOLD_TABLES,
    LOAD_LOG,
    LOAD_ORDER,
    MARKS,
    SALES_COLUMNS,
    SILVER,
    SWITCHES,
    widths,
)

LAYERS = ("bronze", "silver", "gold")
# Every stored table in dependency order: the fifteen loads of a run.
RUN_ORDER = tuple([("bronze", t) for t in LOAD_ORDER] + [("silver", t) for t in LOAD_ORDER]
                  + [("gold", t) for t in GOLD_TABLES])

# The silver tables that each gold table is built from.
GOLD_SOURCES = {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_products": ("crm_prd_info", "erp_px_cat_g1v2"),
    "fact_sales": LOAD_ORDER,
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse root and the catalog databases its layers are published in."""

    spark: SparkSession
    root: str
    prefix: str = ""
    # (layer, table) -> current location, as recorded in the load log; kept
    # here so that reading a table within a run needs no log scan.
    locations: dict = field(default_factory=dict, compare=False, repr=False)
    # The versions that this handle wrote; no others may be deleted through it.
    written: set = field(default_factory=set, compare=False, repr=False)

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def view_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def version_path(self, layer: str, table: str, version: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}/v={version}"

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_meta/load_log"

    @property
    def switches_path(self) -> str:
        return f"{self.root.rstrip('/')}/_meta/switches"

    @property
    def check_history_path(self) -> str:
        return f"{self.root.rstrip('/')}/_meta/check_history"

    @property
    def marks_path(self) -> str:
        return f"{self.root.rstrip('/')}/_meta/marks"


# --- setup ----------------------------------------------------------------------------

def init_warehouse(spark: SparkSession, root: str, prefix: str = "",
                   reset: bool = False) -> Warehouse:
    """Create the three layer databases and re-register every table's current
    version from the load log.  ``reset`` drops the catalog entries first;
    stored files are never removed."""
    wh = Warehouse(spark, root, prefix)
    for layer in LAYERS:
        if reset:
            spark.sql(f"DROP DATABASE IF EXISTS {wh.database(layer)} CASCADE")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database(layer)}")
    # The log tables exist from the start, so reading them never fails.
    spark.createDataFrame([], LOAD_LOG).write.mode("append").parquet(wh.log_path)
    spark.createDataFrame([], SWITCHES).write.mode("append").parquet(wh.switches_path)
    spark.createDataFrame([], CHECK_HISTORY).write.mode("append").parquet(wh.check_history_path)
    spark.createDataFrame([], MARKS).write.mode("append").parquet(wh.marks_path)
    wh.locations.update(logged_locations(wh))
    for (layer, table), location in wh.locations.items():
        publish_view(wh, layer, table, location)
    return wh


def declare_tables(wh: Warehouse, layer: str, run_id: str = "declare",
                   recreate: bool = False) -> None:
    """Give every table of a layer an empty, typed version if it has none, or
    with ``recreate`` in any case; earlier versions stay in storage."""
    schemas = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}[layer]
    existing, stored = current_locations(wh), {}
    for order, (table, schema) in enumerate(schemas.items(), start=1):
        if recreate or (layer, table) not in existing:
            _timed_load(wh, run_id, layer, table, order,
                        lambda s=schema: wh.spark.createDataFrame([], s), stored)
    switch(wh, run_id, stored)


def describe_tables(wh: Warehouse, layers: Sequence[str] = ("bronze", "silver")) -> DataFrame:
    """Every column of the layers' stored tables: its place, type and declared
    text width, with the table's row count."""
    found = []
    for layer in layers:
        for table, schema in {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}[layer].items():
            stored, limits = read_table(wh, layer, table), widths(schema)
            rows = stored.count()
            found += [(layer, table, i, f.name, f.dataType.simpleString(), limits.get(f.name), rows)
                      for i, f in enumerate(stored.schema.fields, start=1)]
    return wh.spark.createDataFrame(
        found, "layer string, table_name string, position int, column_name string, "
               "data_type string, width int, table_rows bigint")


def publish_view(wh: Warehouse, layer: str, table: str, location: str,
                 columns: list[str] | None = None) -> None:
    """Point a layer's view at a stored version, in one catalog change."""
    cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.view_name(layer, table)} AS "
                 f"SELECT {cols} FROM parquet.`{location}`")


def read_table(wh: Warehouse, layer: str, table: str) -> DataFrame:
    """The current version of a stored table, as the load log records it."""
    location = current_locations(wh).get((layer, table))
    if location is None:
        raise LookupError(f"{layer}.{table} has no successful load")
    return wh.spark.read.parquet(location)


def full_refresh(wh: Warehouse, layer: str, table: str, df: DataFrame,
                 run_id: str, publish: bool = True) -> tuple[int, str]:
    """Write ``df`` as a new version of the table, then (unless ``publish`` is
    false) repoint its view at it.

    The row count is observed during the write, so the data is read once. Versions
    are kept, so they are stored as zstd, which takes less room than Spark's default.
    Returns (rows written, location).
    """
    version = f"{run_id}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:6]}"
    location = wh.version_path(layer, table, version)
    obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .parquet(location, compression="zstd")
    wh.written.add(location)
    rows = int(obs.get["rows"])
    if publish:
        publish_view(wh, layer, table, location)
    return rows, location


# --- load log -------------------------------------------------------------------------

def _error_text(exc: BaseException) -> str:
    condition = getattr(exc, "getCondition", None)
    state = getattr(exc, "getSqlState", None)
    parts = []
    try:
        if condition and condition():
            parts.append(str(condition()))
        if state and state():
            parts.append(f"SQLSTATE {state()}")
    except Exception:
        pass
    parts.append(f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
    return "; ".join(parts)


def append_log(wh: Warehouse, rows: list[tuple]) -> None:
    wh.spark.createDataFrame(rows, LOAD_LOG).write.mode("append").parquet(wh.log_path)


def read_log(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(LOAD_LOG).parquet(wh.log_path)


def current_locations(wh: Warehouse) -> dict[tuple[str, str], str]:
    """(layer, table) -> location of the latest successful load."""
    return dict(wh.locations)


def logged_locations(wh: Warehouse) -> dict[tuple[str, str], str]:
    """(layer, table) -> current location, read from storage: that of the
    latest load or, for tables that are replaced together, of the latest
    switch.  One row per table reaches the driver: a small, bounded result."""
    alone = (read_log(wh).filter((F.col("status") == "success") & ~F.col("together"))
             .select("layer", "table_name", F.col("start_time").alias("at"), "location"))
    joint = (wh.spark.read.schema(SWITCHES).parquet(wh.switches_path)
             .select("switched_at", F.explode("tables").alias("name", "location"))
             .select(F.split_part("name", F.lit("."), F.lit(1)).alias("layer"),
                     F.split_part("name", F.lit("."), F.lit(2)).alias("table_name"),
                     F.col("switched_at").alias("at"), "location"))
    latest = alone.unionByName(joint).groupBy("layer", "table_name").agg(
        F.max(F.struct("at", "location")).alias("l"))
    return {(r["layer"], r["table_name"]): r["l"]["location"] for r in latest.collect()}


def run_loads(wh: Warehouse, run_id: str) -> dict[tuple[str, str], Row]:
    """(layer, table) -> log row of the tables that a run has stored.  A run id
    may have been used before: only loads since its last start count."""
    log = [r for r in read_log(wh).filter(F.col("run_id") == run_id).orderBy("start_time")
           .collect()]  # a few rows per table
    start = max((r["start_time"] for r in log if (r["layer"], r["table_name"]) == RUN_ORDER[0]),
                default=None)
    return {(r["layer"], r["table_name"]): r for r in log
            if r["status"] == "success" and (start is None or r["start_time"] >= start)}


def switch(wh: Warehouse, run_id: str, tables: Mapping[tuple[str, str], str]) -> None:
    """Make stored versions the current ones, all at once: one file with one row."""
    if not tables:
        return
    named = {f"{layer}.{table}": location for (layer, table), location in tables.items()}
    wh.spark.createDataFrame([(run_id, _now(), named)], SWITCHES).coalesce(1) \
        .write.mode("append").parquet(wh.switches_path)
    wh.locations.update(tables)
    for (layer, table), location in tables.items():
        publish_view(wh, layer, table, location, _columns(layer, table))


def _columns(layer: str, table: str) -> list[str] | None:
    """The declared columns of a core gold table, which its view lists."""
    return GOLD[table].fieldNames() if layer == "gold" and table in GOLD else None


def load_log(wh: Warehouse, run_id: str | None = None) -> DataFrame:
    """The load log (optionally of one run) in its reporting columns."""
    log = read_log(wh)
    if run_id is not None:
        log = log.filter(F.col("run_id") == run_id)
    return log.select("run_id", "layer", "table_name", "start_time", "seconds", "status",
                      "error", "row_count")


def _timed_load(wh: Warehouse, run_id: str, layer: str, table: str, order: int,
                build: Callable[[], DataFrame], together: dict | None = None,
                as_of: datetime | None = None, inputs: Sequence[str] = ()) -> int:
    """Build and store one table, logging success or failure; re-raise failures.
    The table is current at once, unless its location is collected in
    ``together`` for a later ``switch``.  ``inputs`` are the versions it was built from."""
    start = _now()
    t0 = time.monotonic()
    joint = together is not None

    def log(status: str, error: str | None, rows: int | None, location: str | None) -> None:
        append_log(wh, [(run_id, layer, table, start, int(time.monotonic() - t0), status, error,
                         rows, location, order, as_of, joint, list(inputs))])

    try:
        rows, location = full_refresh(wh, layer, table, build(), run_id, publish=not joint)
    except Exception as exc:
        log("failed", _error_text(exc), None, None)
        raise
    log("success", None, rows, location)
    (together if joint else wh.locations)[(layer, table)] = location
    return rows


_RESULT = StructType([StructField("table_name", StringType()),
                      StructField("load_order", IntegerType()),
                      StructField("rows", LongType())])


def _result(wh: Warehouse, results: list[tuple[str, int, int]], rows_name: str) -> DataFrame:
    df = wh.spark.createDataFrame(results, _RESULT)
    return df.withColumnRenamed("rows", rows_name)


# --- layer loads ----------------------------------------------------------------------

def bronze_source(spark: SparkSession, sources: Mapping[str, str] | str, table: str,
                  fmt: str = "parquet") -> DataFrame:
    """A raw extract read with its declared schema, text widths enforced.

    ``sources`` is a folder of ``<table>.parquet`` files or a mapping of table
    name to path.
    """
    path = raw_path(sources, table) if isinstance(sources, str) else sources[table]
    df = read_extract(spark, path, BRONZE[table], fmt)
    return enforce_widths(df, BRONZE[table], f"bronze.{table}")


def load_bronze(wh: Warehouse, sources: Mapping[str, str] | str, run_id: str,
                fmt: str = "parquet", skip: Collection = (),
                as_of: datetime | None = None) -> DataFrame:
    """Refresh the six bronze tables from the raw extracts, in load order.

    Stops at the first failing table and raises; every load is logged.
    Returns (table_name, load_order, rows_loaded).
    """
    results = []
    for order, table in enumerate(LOAD_ORDER, start=1):
        if ("bronze", table) in skip:
            continue
        rows = _timed_load(wh, run_id, "bronze", table, order,
                           lambda t=table: bronze_source(wh.spark, sources, t, fmt), as_of=as_of)
        results.append((table, order, rows))
    return _result(wh, results, "rows_loaded")


def load_silver(wh: Warehouse, as_of: datetime, run_id: str,
                skip: Collection = ()) -> DataFrame:
    """Rebuild each silver table from its own current bronze table, in load
    order, stamping rows with ``as_of``.  Returns (table_name, load_order,
    rows_written)."""
    results = []
    for order, table in enumerate(LOAD_ORDER, start=1):
        if ("silver", table) in skip:
            continue
        build = SILVER_BUILDS[table]
        rows = _timed_load(wh, run_id, "silver", table, order,
                           lambda t=table, b=build: b(read_table(wh, "bronze", t), as_of),
                           as_of=as_of)
        results.append((table, order, rows))
    return _result(wh, results, "rows_written")


def load_gold(wh: Warehouse, run_id: str, stored: Mapping[tuple[str, str], str] | None = None,
              as_of: datetime | None = None) -> DataFrame:
    """Build, store and publish both dimensions and the fact.

    The fact is built from the dimensions as stored by this call, so its keys
    refer to them.  The three are written first and their views repointed
    only after all three succeed, one right after another, so readers do not
    pair a new dimension with an old fact (or the reverse) while the fact is
    being built.  ``stored`` holds the gold tables that the run has already.
    Returns (table_name, rows_written).
    """
    silver = {t: read_table(wh, "silver", t) for t in LOAD_ORDER}
    results = []
    stored = dict(stored or {})
    read = wh.spark.read.parquet
    builders = {
        "dim_customers": lambda: gold.dim_customers(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(
            silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "fact_sales": lambda: gold.fact_sales(
            silver["crm_sales_details"], read(stored[("gold", "dim_customers")]),
            read(stored[("gold", "dim_products")])),
    }
    for order, table in enumerate(GOLD_TABLES, start=1):
        if ("gold", table) in stored:
            continue
        rows = _timed_load(wh, run_id, "gold", table, order, builders[table], stored, as_of,
                           [wh.locations[("silver", t)] for t in GOLD_SOURCES[table]])
        results.append((table, order, rows))
    switch(wh, run_id, stored)
    return _result(wh, results, "rows_written").select("table_name", "rows_written")


def publish_gold_views(wh: Warehouse) -> DataFrame:
    """Publish the current gold tables as views with their declared columns;
    returns one row per view column (view, position, name, Spark type)."""
    locations = current_locations(wh)
    rows = []
    for table in GOLD_TABLES:
        publish_view(wh, "gold", table, locations[("gold", table)], _columns("gold", table))
        schema = wh.spark.table(wh.view_name("gold", table)).schema
        rows += [(wh.view_name("gold", table), i, f.name, f.dataType.simpleString())
                 for i, f in enumerate(schema.fields, start=1)]
    return wh.spark.createDataFrame(
        rows, "view_name string, position int, column_name string, data_type string")


def stored_checks(wh: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """The nineteen checks over the stored silver and gold tables."""
    return checks.warehouse_checks(
        lambda t: read_table(wh, "silver", t), read_table(wh, "bronze", "crm_sales_details"),
        read_table(wh, "gold", "dim_customers"), read_table(wh, "gold", "dim_products"),
        read_table(wh, "gold", "fact_sales"), as_of)


def check_warehouse(wh: Warehouse, run_id: str, as_of: datetime) -> DataFrame:
    """Run the quality checks after a load and append them to the check history."""
    results = checks.run_quality_checks(stored_checks(wh, as_of))
    stamped = results.select(F.lit(run_id).alias("run_id"), "check_name", "kind", "rows",
                             "passed", F.lit(_now()).cast("timestamp_ntz")
                             .alias("checked_at"))
    stamped.write.mode("append").parquet(wh.check_history_path)
    history = wh.spark.read.schema(CHECK_HISTORY).parquet(wh.check_history_path)
    return history.filter(F.col("run_id") == run_id).select("check_name", "kind", "rows",
                                                            "passed")


# --- whole runs -----------------------------------------------------------------------

def _now() -> datetime:
    """The time in UTC, as the load log and load stamps record it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_run_id() -> str:
    return _now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _run_summary(wh: Warehouse, run_id: str) -> DataFrame:
    """(layer, table_name, rows) of the fifteen tables that the run has stored."""
    loads = run_loads(wh, run_id)
    return wh.spark.createDataFrame(
        [(*step, loads[step]["row_count"]) for step in RUN_ORDER if step in loads],
        "layer string, table_name string, rows bigint")


def warehouse_run(wh: Warehouse, sources: Mapping[str, str] | str,
                  as_of: datetime | None = None, run_id: str | None = None,
                  fmt: str = "parquet",
                  done: Mapping[tuple[str, str], str] | None = None) -> DataFrame:
    """Load bronze, silver and gold in dependency order, then run and store the
    quality checks.  Stops at the first error (logged, then raised).
    ``as_of``, the load stamp, is now unless given; ``done`` holds the tables
    that the run has already.  Returns one row per stored table:
    (layer, table_name, rows)."""
    run_id, as_of, done = run_id or new_run_id(), as_of or _now(), done or {}
    load_bronze(wh, sources, run_id, fmt, done, as_of)
    load_silver(wh, as_of, run_id, done)
    load_gold(wh, run_id, {step: at for step, at in done.items() if step[0] == "gold"}, as_of)
    check_warehouse(wh, run_id, as_of)
    return _run_summary(wh, run_id)


def resume_warehouse_run(wh: Warehouse, run_id: str, sources: Mapping[str, str] | str,
                         as_of: datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Finish a stopped run: keep the tables it loaded before its first
    failure, rebuild that table and every later one from them, log under the
    same run id, then run the checks.  ``as_of`` is the stopped run's, taken
    from its log unless given.  Loads of other runs in between have no effect
    on the result."""
    loads, done = run_loads(wh, run_id), {}
    for step in RUN_ORDER:
        if step not in loads:
            break
        done[step] = loads[step]["location"]
        as_of = as_of or loads[step]["as_of"]
    wh.locations.update({step: at for step, at in done.items() if step[0] != "gold"})
    return warehouse_run(wh, sources, as_of, run_id, fmt, done)


# --- stored steps around the core loads -----------------------------------------------

def store_table(wh: Warehouse, layer: str, table: str, rows: DataFrame,
                run_id: str | None = None) -> DataFrame:
    """Replace one table by ``rows`` (full refresh, logged); returns it as stored."""
    _timed_load(wh, run_id or new_run_id(), layer, table, 1, lambda: rows)
    return read_table(wh, layer, table)


def load_silver_sales_quarantining_dates(wh: Warehouse, as_of: datetime, run_id: str) -> DataFrame:
    """Refresh silver sales without failing on invalid eight-digit dates:
    the offending raw lines go to ``silver.quarantine_sales_dates`` and the
    lines are loaded with those dates null.  Returns (table_name, rows)."""
    raw = read_table(wh, "bronze", "crm_sales_details")
    bad = _timed_load(wh, run_id, "silver", "quarantine_sales_dates", 0,
                      lambda: checks.quarantine_invalid_sales_dates(raw))
    rows = _timed_load(wh, run_id, "silver", "crm_sales_details", 3,
                       lambda: silver.silver_crm_sales_details(raw, as_of, on_invalid_date="null"))
    return wh.spark.createDataFrame(
        [("quarantine_sales_dates", bad), ("crm_sales_details", rows)],
        "table_name string, rows bigint")


# Aggregate tables stored in the gold layer, built from the stored star.
AGGREGATES = ("agg_sales_monthly", "agg_customer_sales", "agg_product_sales")


def load_aggregates(wh: Warehouse, run_id: str) -> DataFrame:
    """Store the aggregate tables next to the star they summarise (full refresh)."""
    fact = read_table(wh, "gold", "fact_sales")
    customers = read_table(wh, "gold", "dim_customers")
    products = read_table(wh, "gold", "dim_products")
    tasks = analytics.counting_tasks(fact)
    builders = {
        "agg_sales_monthly": lambda: analytics.agg_sales_monthly(fact, tasks),
        "agg_customer_sales": lambda: analytics.agg_customer_sales(fact, customers, tasks),
        "agg_product_sales": lambda: analytics.agg_product_sales(fact, products, tasks),
    }
    results = [(name, _timed_load(wh, run_id, "gold", name, i, builders[name]))
               for i, name in enumerate(AGGREGATES, start=1)]
    return wh.spark.createDataFrame(results, "table_name string, rows bigint")


def load_customer_history(wh: Warehouse, run_id: str) -> int:
    """Store the type-2 customer history from the current bronze customers."""
    raw = read_table(wh, "bronze", "crm_cust_info")
    return _timed_load(wh, run_id, "gold", "customer_history", 1,
                       lambda: history.scd2_customer_history(raw))


def apply_sales_changes(wh: Warehouse, feed_df: DataFrame, run_id: str) -> DataFrame:
    """Merge a change feed into the stored bronze sales table.

    The merged table is written as a new version and swapped in, so readers
    see the old table or the new one, never a mix; applying the same feed
    again leaves the table as it is.  Changes with a missing or unknown
    operation go to ``bronze.quarantine_sales_changes``.
    Returns (table_name, rows).
    """
    base = read_table(wh, "bronze", "crm_sales_details")
    bad = _timed_load(wh, run_id, "bronze", "quarantine_sales_changes", 0,
                      lambda: feed.quarantine_bad_changes(feed_df))
    rows = _timed_load(wh, run_id, "bronze", "crm_sales_details", 3,
                       lambda: feed.merge_sales_changes(base, feed_df))
    return wh.spark.createDataFrame(
        [("quarantine_sales_changes", bad), ("crm_sales_details", rows)],
        "table_name string, rows bigint")


def stored_mark(wh: Warehouse, name: str) -> datetime | None:
    """The latest high-water mark stored under ``name`` (one value to the driver)."""
    row = (wh.spark.read.schema(MARKS).parquet(wh.marks_path).filter(F.col("name") == name)
           .agg(F.max("mark")).first())
    return row[0] if row else None


def append_sales_increment(wh: Warehouse, feed_df: DataFrame, run_id: str,
                           mark: datetime | None = None) -> DataFrame:
    """Append the inserts that arrived after the stored high-water mark (or
    ``mark``) to the current bronze sales table, then store the new mark, the
    greatest change time read.

    The enlarged table is written as a new version and swapped in, so readers
    see all of the new rows or none.  A rerun is harmless: lines already
    appended are in the table, so their keys are no longer new.  Returns the
    appended rows.
    """
    mark = mark or stored_mark(wh, "sales_inserts")
    if mark is None:
        raise ValueError("no stored mark: pass the mark of the last handled change")
    base = read_table(wh, "bronze", "crm_sales_details")
    new_rows = feed.incremental_sales_append(base, feed_df, mark).checkpoint(eager=True)
    if not new_rows.isEmpty():
        store_table(wh, "bronze", "crm_sales_details",
                    base.unionByName(new_rows.select(*SALES_COLUMNS)), run_id)
    newest = feed_df.agg(F.max("change_ts")).first()[0]
    if newest is not None and newest > mark:
        wh.spark.createDataFrame([("sales_inserts", run_id, newest)], MARKS) \
            .write.mode("append").parquet(wh.marks_path)
    return new_rows
