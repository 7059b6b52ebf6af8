"""Landing tables.

Export lines land as a table with one row per text line of an export file
(``file_name``, ``line_no``, ``line``, ``survey``).  A file can be delivered
twice in part, so the same (file, line number) may appear more than once; such
rows are complete copies.  Jobs treat each (file, line number) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, tasks: int | None) -> DataFrame:
    """Hash the lines over ``tasks`` tasks by (file, line number); with None leave the scan as it is.

    Only worth its shuffle for a small table stored as one row group, which a
    single task would read.
    """
    return df if tasks is None else df.repartition(tasks, "file_name", "line_no")


def export_lines(spark: SparkSession, folder: str, tasks: int | None = None) -> DataFrame:
    return spread(read_table(spark, folder, "export_lines").select(
        "file_name", "line_no", "line", "survey"), tasks)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_lines").select("file_name", "line_no", "line")


def micro_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "micro_lines").select("file_name", "line_no", "line")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line number).

    Because copies are identical rows, a plain ``distinct`` is exact, and it
    plans as a hash aggregate with map-side de-duplication: a line repeated
    many times collapses inside each map task before the shuffle.
    """
    return lines.distinct()


def dedupe_export_lines(lines: DataFrame, dest: str | None = None,
                        mode: str = "overwrite") -> DataFrame:
    """De-duplicate the landing table; optionally write it as a parquet table.

    Copies collapse map-side first; the distinct rows are then
    range-partitioned on (file, line number) and sorted, so each output file
    holds a contiguous, ordered run of lines with tight min/max statistics,
    and a very large export file is split across several writers instead of
    landing on one.  Returns the written table read back (or the lazy result
    without ``dest``).
    """
    clean = distinct_lines(lines)
    if dest is None:
        return clean
    (clean.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .write.mode(mode).parquet(dest))
    return lines.sparkSession.read.parquet(dest)
