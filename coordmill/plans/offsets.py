"""The offset job: prefix every line of each text file with the byte
position where it starts in that file, written as ``byte_offset TAB line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coordmill.sources import fs, read_lines_with_offsets, write_tsv
from coordmill.sources.sinks import check_destination


def run_offsets(spark: SparkSession, source_dir: str, dest: str,
                rows_dir: str | None = None) -> DataFrame:
    """Index every file under ``source_dir``; fails if ``dest`` exists
    (checked before any work starts).

    Offsets are exact across input splits (see ``coordmill.sources.text``).
    The rows are computed once into a row table (``rows_dir``) that the text
    output and the returned ``file_name, byte_offset, line`` both read.
    """
    from coordmill.session import scratch_dir

    check_destination(spark, source_dir, dest)
    if fs.exists(spark, dest):
        raise FileExistsError(f"path {dest} already exists")
    rows_dir = rows_dir or scratch_dir(spark, "offset-rows")
    read_lines_with_offsets(spark, source_dir).write.mode("errorifexists").parquet(rows_dir)
    table = spark.read.parquet(rows_dir)
    write_tsv(table, dest, ["byte_offset", "line"], mode="errorifexists")
    return table
