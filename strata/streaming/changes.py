"""Structured Streaming jobs over the sales change feed.

The feed arrives as parquet files, in any order of change time.  Each job
writes through a checkpoint, so stopping and restarting it at any point
neither loses nor repeats a change, and no job drops a change for being late:

* ``ingest_sales_changes``: valid changes, deduplicated by change id against
  the stored table (partitioned by change date, so a batch reads only the
  days it touches), appended to a bronze table; invalid changes go to a
  quarantine table the same way.
* ``daily_change_totals``: per-day counts over the ingested (already
  deduplicated) changes; each micro-batch writes the complete, small result
  to its own folder, and readers take the newest folder.
* ``merge_change_stream``: keeps the latest change per sales line in the
  streaming state store and appends each batch's updated lines to an
  applied-changes log; ``merged_target`` applies that log to the stored
  sales table, giving the same table as the batch merge.  From time to time
  the log is folded into a new version of the stored table
  (``compact_changes``), so that readers merge only what came since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from strata.operators import changes as ops
from strata.sources.schemas import SALES_CHANGES, SALES_COLUMNS

LINE_KEY = ("sls_ord_num", "sls_prd_key")
VALUE_COLUMNS = tuple(c for c in SALES_COLUMNS if c not in LINE_KEY)
# The ingested tables are partitioned by the calendar date of the change, so
# the check for already-ingested ids reads only the days a batch touches.
CHANGE_DATE = "change_date"
INGESTED = StructType(SALES_CHANGES.fields + [StructField(CHANGE_DATE, DateType())])
QUARANTINED = StructType([f for f in SALES_CHANGES.fields if f.name in (ops.ID, ops.TS, ops.OP)]
                         + [StructField("reason", StringType()),
                            StructField(CHANGE_DATE, DateType())])

# Versions of the stored target: where each lies and the last batch it contains.
VERSIONS = "folded bigint, location string"


def change_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int = 1) -> DataFrame:
    """The change feed files in ``source_dir`` as a stream, with the declared schema."""
    return (spark.readStream.schema(SALES_CHANGES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    spark.createDataFrame([], schema).write.mode("append").partitionBy(CHANGE_DATE).parquet(path)


def append_new_changes(rows: DataFrame, path: str, schema: StructType) -> None:
    """Append the rows whose change id is not yet in the table at ``path``.

    Copies of a change share its change time, hence its date partition, so
    only the partitions of the dates present in ``rows`` are read to find
    ids already there (their list, one value per day, is all that reaches
    the driver).  Rerunning with the same rows appends nothing.  The rows of a
    day are brought together first, so that a batch adds few files to each.
    """
    spark = rows.sparkSession
    dated = rows.withColumn(CHANGE_DATE, F.to_date(ops.TS))
    days = [r[0] for r in dated.select(CHANGE_DATE).distinct().collect()]
    if not days:
        return
    present = (spark.read.schema(schema).parquet(path)
               .filter(F.col(CHANGE_DATE).isin(days)).select(ops.ID))
    fresh = dated.dropDuplicates([ops.ID]).join(present, ops.ID, "left_anti")
    fresh.select(*[f.name for f in schema.fields]).hint("rebalance", F.col(CHANGE_DATE)) \
        .write.mode("append").partitionBy(CHANGE_DATE).parquet(path)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested change table, in the feed's column order."""
    return spark.read.schema(INGESTED).parquet(path).select(*SALES_CHANGES.fieldNames())


def ingest_sales_changes(stream: DataFrame, bronze_path: str, quarantine_path: str,
                         checkpoint_dir: str, name: str = "ingest_sales_changes") -> StreamingQuery:
    """Start the ingest: each valid change once, with its operation normalised,
    appended to ``bronze_path``; changes with a missing or unknown operation,
    once each with the reason, to ``quarantine_path``.

    No change is ever dropped for arriving late: duplicates are found by
    change id against the stored table (see ``append_new_changes``), not by
    state bounded with a watermark.  A micro-batch replayed after a failure
    finds the rows it already wrote, so restarts neither lose nor repeat a
    change.
    """
    spark = stream.sparkSession
    _ensure_table(spark, bronze_path, INGESTED)
    _ensure_table(spark, quarantine_path, QUARANTINED)
    op = ops.normalized_op()
    reason = F.when(F.col(ops.OP).isNull() | (F.trim(F.col(ops.OP)) == ""), F.lit("missing op")) \
        .otherwise(F.lit("unknown op"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid = batch.withColumn(ops.OP, op).filter(F.col(ops.OP).isin(*ops.VALID_OPS))
            append_new_changes(valid, bronze_path, INGESTED)
            invalid = batch.filter(op.isNull() | ~op.isin(*ops.VALID_OPS)).select(
                ops.ID, ops.TS, ops.OP, reason.alias("reason"))
            append_new_changes(invalid, quarantine_path, QUARANTINED)
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).queryName(name)
            .trigger(availableNow=True).start())


def quarantine_changes(stream: DataFrame, quarantine_path: str, checkpoint_dir: str,
                       name: str = "quarantine_changes") -> StreamingQuery:
    """Start writing changes with a missing or unknown operation, once each,
    with the reason, to their own table."""
    spark = stream.sparkSession
    _ensure_table(spark, quarantine_path, QUARANTINED)
    op = ops.normalized_op()
    reason = F.when(F.col(ops.OP).isNull() | (F.trim(F.col(ops.OP)) == ""), F.lit("missing op")) \
        .otherwise(F.lit("unknown op"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        invalid = batch.filter(op.isNull() | ~op.isin(*ops.VALID_OPS)).select(
            ops.ID, ops.TS, ops.OP, reason.alias("reason"))
        append_new_changes(invalid, quarantine_path, QUARANTINED)

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).queryName(name)
            .trigger(availableNow=True).start())


def daily_change_totals(ingested: DataFrame, results_dir: str, checkpoint_dir: str,
                        name: str = "daily_change_totals") -> StreamingQuery:
    """Start per-day insert, update and delete counts over ingested changes
    (``spark.readStream.schema(INGESTED).parquet(bronze_path)``).

    The aggregate is kept in complete mode (one state row per day, so the
    state stays small), which counts late rows in their own day whenever they
    arrive.  Batch ``n`` writes the whole result to ``batch_id=n``; a replayed
    batch overwrites its own folder, so restarts never double count.
    """
    op = F.col(ops.OP)
    totals = ingested.groupBy(F.to_date(ops.TS).alias("change_date")).agg(
        F.count(F.when(op == "I", 1)).alias("inserts"),
        F.count(F.when(op == "U", 1)).alias("updates"),
        F.count(F.when(op == "D", 1)).alias("deletes"),
        F.sum(F.when(op == "I", F.col("sls_sales"))).alias("inserted_sales"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{results_dir}/batch_id={batch_id}")

    return (totals.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).queryName(name)
            .trigger(availableNow=True).start())


def read_daily_totals(spark: SparkSession, results_dir: str) -> DataFrame:
    """The newest complete result written by ``daily_change_totals``."""
    written = spark.read.parquet(results_dir)
    newest = written.agg(F.max("batch_id").alias("__b"))
    return (written.join(newest, F.col("batch_id") == F.col("__b"))
            .select("change_date", "inserts", "updates", "deletes", "inserted_sales"))


def merge_change_stream(stream: DataFrame, applied_dir: str, checkpoint_dir: str,
                        name: str = "merge_sales_changes", target_dir: str | None = None,
                        compact_every: int = 100) -> StreamingQuery:
    """Start applying the feed line by line.

    The state store holds, per sales line, the latest valid change so far by
    (change time, change id), so an older change arriving late never
    replaces a newer one.  Each batch appends the lines it changed, with
    their current latest change, to ``applied_dir/batch_id=n`` (a replay
    overwrites the same folder).  With ``target_dir``, made by
    ``store_target``, every ``compact_every``-th batch also folds the log into
    a new version of the target.
    """
    valid = ops.valid_changes(stream)
    latest = valid.groupBy(*LINE_KEY).agg(
        F.max(F.struct(ops.TS, ops.ID, ops.OP, *VALUE_COLUMNS)).alias("__l"))
    applied = latest.select(*LINE_KEY, *[F.col(f"__l.{c}").alias(c)
                                         for c in (ops.TS, ops.ID, ops.OP, *VALUE_COLUMNS)])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{applied_dir}/batch_id={batch_id}")
        if target_dir and (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, target_dir, applied_dir, batch_id)

    # An empty first entry: the log can be read before any change has arrived.
    write_batch(stream.sparkSession.createDataFrame([], applied.schema), -1)
    return (applied.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).queryName(name)
            .trigger(availableNow=True).start())


def merged_target(spark: SparkSession, base: DataFrame, applied_dir: str) -> DataFrame:
    """The stored sales table with every applied change: the latest applied
    change of each line wins (a delete removes the line).  Fails if the log
    that ``merge_change_stream`` keeps can't be read."""
    applied = spark.read.parquet(applied_dir).drop("batch_id")
    return ops.merge_changes(base, applied, LINE_KEY)


def _store_version(table: DataFrame, target_dir: str, folded: int) -> None:
    """Write a version, then name it: readers see it only once it is whole."""
    location = f"{target_dir}/data/{uuid.uuid4().hex}"
    table.write.parquet(location)
    (table.sparkSession.createDataFrame([(folded, location)], VERSIONS).coalesce(1)
     .write.mode("append").parquet(f"{target_dir}/versions"))


def _newest_version(spark: SparkSession, target_dir: str) -> tuple[int, DataFrame]:
    folded, location = (spark.read.schema(VERSIONS).parquet(f"{target_dir}/versions")
                        .agg(F.max(F.struct("folded", "location"))).first()[0])
    return folded, spark.read.parquet(location)


def store_target(base: DataFrame, target_dir: str) -> None:
    """Store the table that a change stream is merged into, before its first batch."""
    _store_version(base, target_dir, -1)


def stored_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest stored version, without the changes logged since."""
    return _newest_version(spark, target_dir)[1]


def current_target(spark: SparkSession, target_dir: str, applied_dir: str) -> DataFrame:
    """The newest stored version with every change logged since."""
    folded, base = _newest_version(spark, target_dir)
    logged = spark.read.parquet(applied_dir).filter(F.col("batch_id") > folded)
    return ops.merge_changes(base, logged.drop("batch_id"), LINE_KEY)


def compact_changes(spark: SparkSession, target_dir: str, applied_dir: str,
                    upto: int | None = None) -> int:
    """Fold the log up to batch ``upto`` into a new version; returns the last batch folded.

    Without ``upto`` the whole log is folded, which needs a stopped stream, as
    its newest batch may still be incomplete.  An entry holds the latest change
    of its line, so a batch that is replayed after it was folded changes
    nothing, nor does a late, older change.  If the work stops halfway, the
    version is never named and the old one stays.  Log entries and older
    versions are left in place for those who still read them.
    """
    folded, base = _newest_version(spark, target_dir)
    log = spark.read.parquet(applied_dir)
    if upto is None:
        upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None or upto <= folded:
        return folded
    part = log.filter((F.col("batch_id") > folded) & (F.col("batch_id") <= upto))
    _store_version(ops.merge_changes(base, part.drop("batch_id"), LINE_KEY), target_dir, upto)
    return upto
