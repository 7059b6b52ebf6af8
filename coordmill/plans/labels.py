"""The labelling job: render each tab-separated point as a fixed sentence.

Field text is copied verbatim, never trimmed or parsed; an empty or missing
first or second field gives ``found null``.  One label per input line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.functions import label_sentence, tab_field
from coordmill.sources import write_tsv
from coordmill.sources.sinks import check_destination, delivery_folder

LINE_KEY = ("file_name", "line_no")


def label_rows(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``label`` for each line's fields one and two."""
    return lines.withColumn("label", label_sentence(tab_field(line, 0), tab_field(line, 1)))


def run_labels(spark: SparkSession, lines: DataFrame, dest: str,
               dedupe: bool = True) -> DataFrame:
    """Write one label per distinct input line to ``dest`` (replacing it);
    ``dedupe=False`` for input whose file lines are unique already."""
    lines = lines.select(*LINE_KEY, "line")
    rows = label_rows(lines.distinct() if dedupe else lines).select(*LINE_KEY, "label")
    write_tsv(rows, dest, ["label"], mode="overwrite")
    return rows


def run_labels_on_folder(spark: SparkSession, source_dir: str, dest: str) -> DataFrame:
    """Label every line of every part file under ``source_dir``, which ``dest``
    may not overlap."""
    check_destination(spark, source_dir, dest)
    lines = spark.read.option("recursiveFileLookup", "true").text(delivery_folder(spark, source_dir))
    rows = label_rows(lines, "value").select("label")
    write_tsv(rows, dest, ["label"], mode="overwrite")
    return rows


def etl_label_rows(etl: DataFrame) -> DataFrame:
    """Labels of ETL output rows (``x_micro``/``y_micro`` as decimal text)."""
    return etl.select(*LINE_KEY, label_sentence(F.col("x_micro").cast("string"),
                                                F.col("y_micro").cast("string")).alias("label"))
