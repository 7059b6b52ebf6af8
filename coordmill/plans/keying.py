"""The keying job: an integer key from the absolute longitude and a signed
micro-degree value per coordinate line, written as ``x_key TAB y_micro``.

Non-pair lines are dropped (and written to their own folder on request); pair
lines with a bad number are dropped silently.  Narrow except for the
de-duplication of repeated landing rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.operators import classify_lines, key_points, parse_points
from coordmill.operators.lines import POINT, REJECTED
from coordmill.sources import fs, write_tsv
from coordmill.sources.sinks import check_destination, write_file_texts
from coordmill.sources.text import source_file

LINE_KEY = ("file_name", "line_no")


def keyed_rows(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """``file_name, line_no, x_key, y_micro`` for every point line, once
    (``dedupe=False`` for input whose file lines are unique already)."""
    rows = key_points(parse_points(lines)).select(*LINE_KEY, "x_key", "y_micro")
    return rows.distinct() if dedupe else rows


def classified_once(lines: DataFrame, keep_text_for: tuple[str, ...]) -> DataFrame:
    """Classify every line once and keep it for several outputs.

    Line text is kept only for the kinds in ``keep_text_for`` (the rejected or
    quarantined lines an output reports), so what is persisted is a few
    numbers per line.  Lost blocks are recomputed from the source.
    """
    classified = classify_lines(lines)
    keep = F.col("kind").isin(*keep_text_for) if keep_text_for else F.lit(False)
    return classified.select(*LINE_KEY, "kind", "x", "y",
                             F.when(keep, F.col("line")).alias("line")).persist(
        StorageLevel.MEMORY_AND_DISK)


def run_keying(spark: SparkSession, lines: DataFrame, dest: str,
               rejected_dest: str | None = None, source_dir: str | None = None,
               rows_dir: str | None = None, dedupe: bool = True) -> DataFrame:
    """Write keyed points to ``dest`` as ``x_key TAB y_micro`` text; fails if
    ``dest`` already exists (checked before any work starts).

    The keyed rows are computed once into a row table (``rows_dir``, by
    default a fresh folder under the checkpoint folder) that the text output
    and the returned DataFrame both read.  With ``rejected_dest`` the non-pair
    lines are written there as a table (``file_name, line_no, line``) from the
    same single classification pass.  ``dedupe=False`` is for input whose
    file lines are unique already (lines read from a folder).
    """
    from coordmill.session import scratch_dir

    if source_dir is not None:
        for out in (dest, rejected_dest, rows_dir):
            if out is not None:
                check_destination(spark, source_dir, out)
    for out in (dest, rejected_dest):
        if out is not None and fs.exists(spark, out):
            raise FileExistsError(f"path {out} already exists")
    rows_dir = rows_dir or scratch_dir(spark, "keyed-rows")
    if rejected_dest is None:
        rows = keyed_rows(lines, dedupe)
        classified = None
    else:
        classified = classified_once(lines, (REJECTED,))
        points = classified.where(F.col("kind") == POINT)
        rows = key_points(points).select(*LINE_KEY, "x_key", "y_micro")
        rows = rows.distinct() if dedupe else rows
    try:
        rows.write.mode("errorifexists").parquet(rows_dir)
        table = spark.read.parquet(rows_dir)
        write_tsv(table, dest, ["x_key", "y_micro"], mode="errorifexists")
        if classified is not None:
            (classified.where(F.col("kind") == REJECTED).select(*LINE_KEY, "line").distinct()
             .write.mode("errorifexists").parquet(rejected_dest))
    finally:
        if classified is not None:
            classified.unpersist()
    return table


def keyed_text(rows: DataFrame) -> DataFrame:
    """Keyed rows with their output text ``x_key TAB y_micro``."""
    return rows.withColumn("line", F.concat(F.col("x_key").cast("string"), F.lit("\t"),
                                            F.col("y_micro").cast("string")))


def run_keying_then_offsets(spark: SparkSession, lines: DataFrame, keyed_dest: str,
                            offsets_dest: str) -> DataFrame:
    """Keying output file by file, then the offset job over that output.

    Returns ``file_name, line_no, byte_offset, line`` where ``file_name`` and
    ``line_no`` name the source line.  The offsets come from reading the
    written keyed files back; they are matched to source lines through the
    running byte count of each file's keyed lines in source order, computed
    by a segmented scan so that no file's rows meet in one task.
    """
    from coordmill.operators.segments import running_within_group

    from coordmill.plans.offsets import run_offsets
    from coordmill.session import scratch_dir

    if fs.exists(spark, keyed_dest):
        raise FileExistsError(f"path {keyed_dest} already exists")
    # Stored, so that the lines are parsed once for the files and the running count.
    rows_dir = scratch_dir(spark, "keyed-rows")
    keyed_rows(lines).write.parquet(rows_dir)
    rows = keyed_text(spark.read.parquet(rows_dir))
    write_file_texts(rows, keyed_dest)
    offsets = run_offsets(spark, keyed_dest, offsets_dest)
    read_back = offsets.select(source_file(F.col("file_name")).alias("file_name"),
                               "byte_offset", F.col("line").alias("_written"))
    expected = running_within_group(rows, "file_name", ["line_no"],
                                    F.octet_length("line") + 1, before_col="byte_offset")
    joined = expected.join(read_back, ["file_name", "byte_offset"], "left")
    same = F.when(F.col("line") == F.col("_written"), F.lit(True)).otherwise(F.raise_error(F.concat_ws(
        " ", F.lit("no such line at offset"), F.col("byte_offset").cast("string"), F.lit("of"),
        F.col("file_name"))).cast("boolean"))
    return joined.where(same).select(
        "file_name", "line_no", "byte_offset", "line")
