"""Ingest quality report per delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordmill.functions import wraps
from coordmill.operators.lines import BAD, POINT, REJECTED, classify_lines

_COUNTS = ("n_lines", "n_rejected", "n_pairs", "n_points", "n_bad", "n_wrapped")


def file_line_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: lines, rejected lines, pair lines, points, bad pairs and
    points whose micro-units wrap.  Files without lines get zeros.

    Lines are reduced to one small row each (file, line number, kind, wrap
    flag) before the de-duplicating shuffle; the per-file counts then meet the
    file table in one join on ``file_name``.
    """
    classified = classify_lines(lines)
    slim = classified.select(
        "file_name", "line_no", "kind",
        ((F.col("kind") == POINT) & (wraps("x") | wraps("y"))).alias("wrapped")).distinct()
    counts = slim.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == REJECTED).alias("n_rejected"),
        F.count_if(F.col("kind") != REJECTED).alias("n_pairs"),
        F.count_if(F.col("kind") == POINT).alias("n_points"),
        F.count_if(F.col("kind") == BAD).alias("n_bad"),
        F.count_if(F.col("wrapped")).alias("n_wrapped"))
    out = files.select("file_name", "survey").join(counts, "file_name", "left")
    return out.select("file_name", "survey",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in _COUNTS])


# Unit of the coordinate reference codes that appear in deliveries:
# EPSG:4326 is geographic (degrees); EPSG:3857 (web Mercator) and the UTM
# zones EPSG:32601-32660 (north) and EPSG:32701-32760 (south) are projected
# (metres).  Other codes have no known unit here.
DEGREE_CODES = (4326,)
METRE_CODES = (3857,)
UTM_ZONE_RANGES = ((32601, 32660), (32701, 32760))


def crs_code(crs: F.Column) -> F.Column:
    """``EPSG:<n>`` from a code written in any case or spacing, else null."""
    digits = F.regexp_extract(F.upper(F.regexp_replace(crs, r"\s+", "")), r"^EPSG:([0-9]+)$", 1)
    return F.when(digits != "", F.concat(F.lit("EPSG:"), digits))


def declared_unit(code: F.Column) -> F.Column:
    n = F.substring_index(code, ":", -1).try_cast("int")
    utm = None
    for low, high in UTM_ZONE_RANGES:
        inside = n.between(low, high)
        utm = inside if utm is None else (utm | inside)
    return (F.when(n.isin(*DEGREE_CODES), F.lit("degree"))
            .when(n.isin(*METRE_CODES) | utm, F.lit("metre")))


def crs_unit_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: the declared coordinate reference, the unit it implies, the
    unit its points suggest, and whether the two disagree.

    Points whose |x| <= 180 and |y| <= 90 could be degrees; any point outside
    that range means the file is in projected metres, which also means its
    micro-unit keys wrap.  ``inferred_unit`` is null for a file without
    points, ``mismatch`` is null when either unit is unknown.
    """
    points = classify_lines(lines).where(F.col("kind") == POINT)
    slim = points.select("file_name", "line_no",
                         ((F.abs("x") <= 180) & (F.abs("y") <= 90)).alias("degree_like")).distinct()
    counts = slim.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("degree_like")).alias("n_degree_like"))
    out = files.select("file_name", "survey", "crs").join(counts, "file_name", "left")
    n_points = F.coalesce(F.col("n_points"), F.lit(0)).cast("long")
    n_degree = F.coalesce(F.col("n_degree_like"), F.lit(0)).cast("long")
    inferred = (F.when(n_points == 0, F.lit(None).cast("string"))
                .when(n_degree == n_points, F.lit("degree")).otherwise(F.lit("metre")))
    code = crs_code(F.col("crs"))
    declared = declared_unit(code)
    return out.select(
        "file_name", "survey", "crs", code.alias("crs_code"), declared.alias("declared_unit"),
        n_points.alias("n_points"), n_degree.alias("n_degree_like"),
        inferred.alias("inferred_unit"),
        F.when(declared.isNotNull() & inferred.isNotNull(), declared != inferred)
        .alias("mismatch"))


# A delivery counts as late when it lands more than this many days after the
# survey line was recorded.
LATE_AFTER_DAYS = 30


def survey_ingest_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per survey: files, files without lines, line counts by kind, wrapped
    points, late deliveries and files without a recording time.

    Rolled up from :func:`file_line_audit`, so the survey-level aggregate
    runs over one row per file: a survey holding a large share of all lines
    costs no more here than any other.
    """
    audit = file_line_audit(lines, files)
    times = files.select("file_name", "recorded_at", "delivered_at")
    late = (F.col("recorded_at").isNotNull()
            & (F.col("delivered_at") > F.col("recorded_at")
               + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")))
    per_file = audit.join(times, "file_name")
    return per_file.groupBy("survey").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("n_lines") == 0).alias("n_empty_files"),
        *[F.sum(c).cast("long").alias(c) for c in _COUNTS],
        F.count_if(late).alias("n_late_files"),
        F.count_if(F.col("recorded_at").isNull()).alias("n_unrecorded_files"))
