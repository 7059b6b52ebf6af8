"""Scheduled runs that process only what arrived since the previous run.

ETL append: a run first records a batch, that is a name and its files, then
writes the batch's rows as one partition of the delivery table, then records
that the batch is done.  A run that finds an unfinished batch repeats exactly
that one, which replaces its partition, before it looks for new files.

Signal merge: a delivery is reduced to its earliest line per key, and those keys
that are new or now have an earlier line are appended to the signal table.
Readers keep the earliest line per key over all deliveries.  Nothing stored is ever rewritten, so a stopped merge loses
nothing, and one that runs again changes nothing.  ``compact_signal_table``
writes a table without the superseded rows to a new folder now and then.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coordmill.operators import first_per_key, key_points, parse_points, signal_product
from coordmill.plans.etl import etl_rows
from coordmill.plans.signal_job import write_quarantine
from coordmill.sources import fs

# Files of one batch: bounds the list that is sent to every task.
FILES_PER_BATCH = 100_000
SIGNAL_COLUMNS = ("x_key", "y_micro", "file_name", "line_no")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if fs.exists(spark, path) else None


def _write_batch(spark: SparkSession, lines: DataFrame, delivery_table: str, state_table: str,
                 batch: str) -> int:
    """Write the rows of a recorded batch, then record it as done."""
    files = spark.read.parquet(state_table).where(
        (F.col("batch") == batch) & ~F.col("done")).select("file_name").distinct()
    names = files.agg(F.count(F.lit(1)).alias("n"), F.min("file_name").alias("first"),
                      F.max("file_name").alias("last")).first()
    # The range prunes row groups of the landing table by their statistics.
    chosen = lines.where(F.col("file_name").between(names["first"], names["last"])).join(
        F.broadcast(files), "file_name", "left_semi")
    (etl_rows(chosen).withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(delivery_table))
    _record(spark.createDataFrame([(None,)], "file_name string"), state_table, batch, done=True)
    return int(names["n"])


def _record(files: DataFrame, state_table: str, batch: str, done: bool) -> None:
    (files.select("file_name", F.lit(batch).alias("batch"), F.lit(done).alias("done"))
     .coalesce(1).write.mode("append").parquet(state_table))


def run_etl_increment(spark: SparkSession, lines: DataFrame, files: DataFrame,
                      delivery_table: str, state_table: str, cutoff=None,
                      files_per_batch: int = FILES_PER_BATCH) -> int:
    """Process export files not yet recorded in ``state_table`` (delivered at
    or before ``cutoff`` when given).  Returns the number of files processed."""
    candidates = files.select("file_name", "delivered_at")
    if cutoff is not None:
        candidates = candidates.where(F.col("delivered_at") <= F.lit(cutoff))
    processed = 0
    while True:
        state = _read_or_none(spark, state_table)
        new = candidates
        if state is not None:
            open_batches = state.groupBy("batch").agg(F.max("done").alias("done")).where("not done")
            for row in open_batches.collect():
                processed += _write_batch(spark, lines, delivery_table, state_table, row["batch"])
            new = candidates.join(state.select("file_name"), "file_name", "left_anti")
        new = new.orderBy("delivered_at", "file_name").limit(files_per_batch).select("file_name")
        if new.isEmpty():
            return processed
        batch = uuid.uuid4().hex
        _record(new, state_table, batch, done=False)
        processed += _write_batch(spark, lines, delivery_table, state_table, batch)


def read_etl_delivery(spark: SparkSession, delivery_table: str) -> DataFrame:
    return spark.read.parquet(delivery_table).select("file_name", "line_no", "x_micro", "y_micro")


def merge_signal_table(spark: SparkSession, lines: DataFrame, table: str,
                       quarantine_table: str | None = None) -> DataFrame:
    """Merge ``lines`` into the signal table at ``table``.

    Per key the table keeps ``y_micro`` of its earliest line in source order
    across all merged deliveries, with ``signal`` its exact product and the
    winning ``file_name``/``line_no``.  Bad pair lines are appended to
    ``quarantine_table``; read it with ``distinct``, as a repeated merge
    appends them again.
    """
    if quarantine_table is not None:
        write_quarantine(lines, quarantine_table, mode="append")
    return merge_firsts(spark, first_per_key(key_points(parse_points(lines))), table)


def merge_firsts(spark: SparkSession, firsts: DataFrame, table: str) -> DataFrame:
    """Append earliest-line-per-key rows (``x_key, y_micro, file_name, line_no``)
    to the signal table where they change it.  Merging the same rows twice adds nothing."""
    firsts = firsts.select(*SIGNAL_COLUMNS)
    known = _read_or_none(spark, table)
    if known is not None:
        place = F.struct("file_name", "line_no")
        known = known.groupBy("x_key").agg(F.min(place).alias("_known"))
        firsts = firsts.join(known, "x_key", "left").where(
            F.col("_known").isNull() | (place < F.col("_known"))).select(*SIGNAL_COLUMNS)
    firsts.write.mode("append").parquet(table)
    return read_signal_table(spark, table)


def read_signal_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per key: its earliest line over all merged deliveries."""
    rows = spark.read.parquet(table).select(*SIGNAL_COLUMNS)
    return signal_product(first_per_key(rows)).select("x_key", "y_micro", "signal", "file_name", "line_no")


def compact_signal_table(spark: SparkSession, table: str, dest: str) -> DataFrame:
    """Write the signal table with one row per key to the new folder ``dest``."""
    first_per_key(spark.read.parquet(table)).select(*SIGNAL_COLUMNS).write.parquet(dest)
    return read_signal_table(spark, dest)


def withdraw_survey(spark: SparkSession, lines: DataFrame, survey: str, table: str, dest: str,
                    quarantine_table: str | None = None, quarantine_dest: str | None = None) -> DataFrame:
    """Write the signal table to the new folder ``dest`` as if ``survey`` had never been delivered.

    Only keys whose value comes from the survey change: each falls back to its
    earliest line of another survey in ``lines`` (which has a column ``survey``),
    or disappears.  The quarantine table, if given, is rewritten without the
    survey's lines.  An unknown survey, or one withdrawn before, changes nothing.
    """
    withdrawn = lines.where(F.col("survey") == survey).select("file_name").distinct()
    current = first_per_key(spark.read.parquet(table)).select(*SIGNAL_COLUMNS)
    supplied = current.join(withdrawn, "file_name", "left_semi").select("x_key")
    others = key_points(parse_points(lines.where(~F.col("survey").eqNullSafe(survey))))
    fallback = first_per_key(others.join(supplied, "x_key", "left_semi")).select(*SIGNAL_COLUMNS)
    current.join(withdrawn, "file_name", "left_anti").unionByName(fallback).write.parquet(dest)
    if quarantine_table is not None:
        spark.read.parquet(quarantine_table).join(withdrawn, "file_name", "left_anti").write.parquet(quarantine_dest)
    return read_signal_table(spark, dest)


def late_delivery_effect(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Keys whose value a later delivery changed: ``x_key, first_y, final_y, n_changes, last_changed_at``.

    Files arrive in order of ``delivered_at``, equal times together.  A key's
    points are reduced to the earliest per arrival before the arrivals are gone
    through in order, so a frequent key costs one row per arrival.
    """
    keyed = key_points(parse_points(lines))
    per_file = keyed.groupBy("x_key", "file_name").agg(F.min(F.struct("line_no", "y_micro")).alias("first"))
    arrivals = per_file.join(files.select("file_name", "delivered_at"), "file_name").groupBy(
        "x_key", "delivered_at").agg(F.min(F.struct("file_name", "first.line_no", "first.y_micro")).alias("first"))
    order = Window.partitionBy("x_key").orderBy("delivered_at")
    states = arrivals.withColumn("y", F.min("first").over(order)["y_micro"])
    states = states.withColumn("changed", F.col("y") != F.lag("y").over(order))
    return states.groupBy("x_key").agg(
        F.min_by("y", "delivered_at").alias("first_y"), F.max_by("y", "delivered_at").alias("final_y"),
        F.count_if("changed").alias("n_changes"),
        F.max(F.when(F.col("changed"), F.col("delivered_at"))).alias("last_changed_at")).where("n_changes > 0")
