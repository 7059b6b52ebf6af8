"""The ETL job: extract, transform, publish.

* extract - keep coordinate lines whose two numbers parse, rewrite both in
  canonical double text (``x_text TAB y_text``);
* transform - scale both values to signed micro-units (``x_micro TAB y_micro``);
* publish - deliver the transform output into a delivery folder, replacing it.

Extract and transform fuse into one narrow Spark stage; the only shuffle is the
de-duplication of repeated landing rows, done on the small projected rows.
The canonical text round-trips each double exactly, so scaling the parsed
double gives the same result as re-parsing the extract text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.functions import micro, number_value, tab_field_count
from coordmill.operators import canonical_points, parse_points, scale_points
from coordmill.operators.lines import bad_pair_check, with_columns_once
from coordmill.sources import publish, write_tsv
from coordmill.sources.sinks import check_destination

LINE_KEY = ("file_name", "line_no")


def extract_rows(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, x_text, y_text`` for every point line, once."""
    return canonical_points(parse_points(lines)).select(
        *LINE_KEY, "x_text", "y_text").distinct()


def etl_rows(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """``file_name, line_no, x_micro, y_micro`` for every point line, once.

    ``dedupe=False`` is for input whose (file, line number) pairs are unique
    already, such as lines read from a folder: the job then has no shuffle.
    """
    rows = scale_points(parse_points(lines)).select(*LINE_KEY, "x_micro", "y_micro")
    return rows.distinct() if dedupe else rows


def transform_rows(extract: DataFrame, line: str = "line") -> DataFrame:
    """Strict transform of tab-separated point text.

    A line with fewer than two fields, or a first or second field that is not
    a finite number, fails the job.  Fields after the second are ignored.
    """
    parts = F.split(F.col(line), "\t", -1)
    two = tab_field_count(line) >= 2
    parsed = with_columns_once(extract, {
        "x": F.when(two, number_value(F.get(parts, 0))),
        "y": F.when(two, number_value(F.get(parts, 1)))}).withColumn("_check_text", F.col(line))
    checked = parsed.where(bad_pair_check(what="extract line")).drop("_check_text")
    return checked.select(*LINE_KEY, micro("x").alias("x_micro"), micro("y").alias("y_micro"))


def run_extract_stage(lines: DataFrame, extract_dir: str) -> DataFrame:
    """Write ``x_text TAB y_text`` lines to ``extract_dir`` (replacing it)."""
    rows = extract_rows(lines)
    write_tsv(rows, extract_dir, ["x_text", "y_text"], mode="overwrite")
    return rows


def run_transform_stage(extract: DataFrame, transform_dir: str) -> DataFrame:
    """Strictly scale tab-separated point lines, writing ``x_micro TAB
    y_micro`` to ``transform_dir`` (replacing it).  Nothing is written when a
    line is malformed: the job fails before its output is committed."""
    rows = transform_rows(extract.select(*LINE_KEY, "line").distinct())
    write_tsv(rows, transform_dir, ["x_micro", "y_micro"], mode="overwrite")
    return rows


def run_etl(spark: SparkSession, lines: DataFrame, transform_dir: str, delivery_dir: str,
            extract_dir: str | None = None, source_dir: str | None = None,
            rows_dir: str | None = None, dedupe: bool = True) -> DataFrame:
    """Run extract, transform and publish over ``lines``.

    One job parses, scales and de-duplicates the lines into a row table
    (``rows_dir``: file, line number, both doubles and both micro values);
    the extract text (only when ``extract_dir`` is given), the transform text
    and the delivery are then rendered from that table by light scans, so the
    lines are parsed once.

    ``source_dir``, when the lines come from a folder, guards against an
    output folder equal to or inside it.  Output folders are replaced; new
    files appear only when each write commits, so a stopped run can simply be
    started again with the same arguments.  Returns the delivered rows with
    their source file and line number.  ``dedupe=False`` skips removing
    repeated (file, line number) rows, for input where they are unique (lines
    read from a folder); the run is then free of shuffles.
    """
    from coordmill.session import scratch_dir

    if source_dir is not None:
        for dest in (transform_dir, delivery_dir, extract_dir, rows_dir):
            if dest is not None:
                check_destination(spark, source_dir, dest)
    rows_dir = rows_dir or scratch_dir(spark, "etl-rows")
    points = parse_points(lines).select(*LINE_KEY, "x", "y")
    if dedupe:
        points = points.distinct()
    scale_points(points).write.mode("overwrite").parquet(rows_dir)
    table = spark.read.parquet(rows_dir)
    if extract_dir is not None:
        write_tsv(canonical_points(table), extract_dir, ["x_text", "y_text"], mode="overwrite")
    write_tsv(table, transform_dir, ["x_micro", "y_micro"], mode="overwrite")
    publish(spark, transform_dir, delivery_dir, exact=False)
    return table.select(*LINE_KEY, "x_micro", "y_micro")
