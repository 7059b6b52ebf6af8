"""Converted points and quarantined ones in one folder whose versions change as a whole.

Points wait in quarantine when their file came without a coordinate reference.
``replay_quarantine`` brings back those whose file says itself that it is in
degrees.  Readers see both tables before a replay or both after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.functions.geo import reference_code
from coordmill.operators.lines import with_columns_once
from coordmill.sources import versions

#: What a projection block in degrees says, and nothing else about these two words.
IN_DEGREES = ("PROJECTION GEOGRAPHIC", "UNITS DD")


def _add(df: DataFrame, root: str, name: str) -> str:
    part = versions.new_part(name)
    df.write.parquet(f"{root}/{part}")
    return part


def store_positions(spark: SparkSession, points: DataFrame, quarantine: DataFrame, root: str) -> None:
    """Make the two tables that ``run_reproject`` writes the current version of ``root``."""
    before = versions.current(spark, root)
    versions.switch(spark, root, before, [_add(points, root, "points"), _add(quarantine, root, "quarantine")])


def read_positions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The converted points and the quarantine of the current version."""
    *points, quarantine = [f"{root}/{part}" for part in versions.current(spark, root).parts]
    return spark.read.parquet(*points), spark.read.parquet(quarantine)


def files_in_degrees(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``file_name`` of files without a coordinate reference whose projection block says degrees.

    Every line on the projection or the units has to agree.
    """
    about = lines.where(F.col("line").rlike(r"(?i)^[ \t]*(projection|units)([ \t]|$)"))
    words = F.upper(F.trim(F.regexp_replace("line", r"[ \t]+", " ")))
    said = about.select("file_name", words.alias("words")).groupBy("file_name").agg(
        *[F.bool_or(F.col("words") == text).alias(f"says_{k}") for k, text in enumerate(IN_DEGREES)],
        F.bool_and(F.col("words").isin(*IN_DEGREES)).alias("nothing_else"))
    named = files.where(reference_code(F.col("crs")) != "").select("file_name")
    return said.where("says_0 and says_1 and nothing_else").select("file_name").join(named, "file_name", "left_anti")


def replay_quarantine(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Move the points of ``files_in_degrees`` from the quarantine to the converted points.

    Points that no place on earth has stay.  A run that is stopped changes
    nothing, and a second one finds nothing more to move.  Returns the points
    moved: ``file_name, line_no, survey, lon, lat``.
    """
    before = versions.current(spark, root)
    _, quarantine = read_positions(spark, root)
    known = files_in_degrees(lines, files).withColumn("in_degrees", F.lit(True))
    judged = with_columns_once(quarantine.join(known, "file_name", "left"), {"back": F.coalesce(
        F.col("in_degrees") & (F.col("reason") == "reference") & (F.abs("x") <= 180) & (F.abs("y") <= 90), F.lit(False))})
    moved = _add(judged.where("back").select("file_name", "line_no", "survey", F.col("x").alias("lon"), F.col("y").alias("lat")),
                 root, "points")
    found = spark.read.parquet(f"{root}/{moved}")
    if not found.isEmpty():
        rest = _add(judged.where("not back").select(quarantine.columns), root, "quarantine")
        versions.switch(spark, root, before, [*before.parts[:-1], moved, rest])
    return found
