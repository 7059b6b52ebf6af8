"""One function per named query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the landing tables as ``<name>.parquet``.  Every function
reads whole tables and returns a DataFrame (lazy unless the query's job has to
write output, in which case the job runs and its result is returned).  Output
folders of such jobs go to a fresh folder under the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill import operators as ops
from coordmill import sources as src

LINE_KEY = ("file_name", "line_no")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return src.export_lines(spark, folder).select("file_name", "line_no", "line")


def _checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the senders that check their numbers: input of the jobs that a bad one fails."""
    return src.read_table(spark, folder, "export_lines_clean").select("file_name", "line_no", "line")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    """Every point (pair line with two valid numbers), copies not yet removed."""
    return ops.parse_points(_lines(spark, folder))


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.key_points(_points(spark, folder))


# ---------------------------------------------------------------- line filters

def filter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.filter_pairs(_lines(spark, folder)).select(
        *LINE_KEY, "x_token", "y_token").distinct()


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rejected_lines(_lines(spark, folder)).select(*LINE_KEY, "line").distinct()


def _once_per_line(df: DataFrame) -> DataFrame:
    """One row per (file, line number).  Used where rows carry doubles: a
    ``distinct`` would normalise -0.0 to 0.0 in its grouping keys, while
    copies of a line are whole-row copies, so keeping any one is exact."""
    return df.dropDuplicates(list(LINE_KEY))


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    return _once_per_line(_points(spark, folder).select(*LINE_KEY, "x", "y"))


def parse_points_strict(spark: SparkSession, folder: str) -> DataFrame:
    return _once_per_line(ops.parse_points_strict(_checked_lines(spark, folder)).select(
        *LINE_KEY, "x", "y"))


def unparsable_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unparsable_pairs(_lines(spark, folder)).select(*LINE_KEY, "line").distinct()


def dedupe_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.session import scratch_dir

    dest = scratch_dir(spark, "export-lines-distinct")
    return src.dedupe_export_lines(src.export_lines(spark, folder), dest).select(
        "file_name", "line_no", "line", "survey")


# ------------------------------------------------------------ point transforms

def scale_points(spark: SparkSession, folder: str) -> DataFrame:
    return ops.scale_points(_points(spark, folder)).select(
        *LINE_KEY, "x_micro", "y_micro").distinct()


def key_points(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder).select(*LINE_KEY, "x_key", "y_micro").distinct()


def signal_product(spark: SparkSession, folder: str) -> DataFrame:
    return ops.signal_product(_keyed(spark, folder)).select(
        *LINE_KEY, "x_key", "y_micro", "signal").distinct()


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    return ops.composite_key(_keyed(spark, folder)).select(*LINE_KEY, "pair_key").distinct()


def wrapped_points(spark: SparkSession, folder: str) -> DataFrame:
    return _once_per_line(ops.wrapped_points(_points(spark, folder)).select(
        *LINE_KEY, "x", "y", "x_micro", "y_micro"))


# ------------------------------------------------------------------ per key

def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return ops.first_per_key(_keyed(spark, folder)).select(
        "x_key", "y_micro", "file_name", "line_no")


def sort_by_text_key(spark: SparkSession, folder: str) -> DataFrame:
    firsts = ops.first_per_key(_keyed(spark, folder)).select("x_key", "y_micro")
    return ops.sort_by_text_key(firsts).select("x_key", "y_micro", "pos")


def conflicting_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.conflicting_keys(_keyed(spark, folder)).select(
        "x_key", "n_points", "n_values", "min_y", "max_y")


def heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.heavy_keys(_keyed(spark, folder), top=100)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_keys(_keyed(spark, folder))


# ----------------------------------------------------------- reports

def file_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.file_line_audit(_lines(spark, folder), src.export_files(spark, folder))


def survey_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey: files, lines by kind, wrapped points, late and unrecorded
    deliveries."""
    from coordmill.operators.audit import survey_ingest_summary as summary

    return summary(_lines(spark, folder), src.export_files(spark, folder))


def crs_unit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose declared coordinate reference disagrees with the size of
    their coordinates (metres under a degree code, or the reverse)."""
    from coordmill.operators.audit import crs_unit_check as check

    return check(_lines(spark, folder), src.export_files(spark, folder))


# ------------------------------------------------- tab-separated inputs

def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return src.extract_lines(spark, folder)


def _micro(spark: SparkSession, folder: str) -> DataFrame:
    return src.micro_lines(spark, folder)


def read_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tsv_fields(_micro(spark, folder), 3).select(
        *LINE_KEY, "_c0", "_c1", "_c2").distinct()


def project_positional(spark: SparkSession, folder: str) -> DataFrame:
    return ops.project_positional(_extract(spark, folder), {0: "x", 1: "y"}).select(
        *LINE_KEY, "x", "y").distinct()


def normalize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.normalize_numbers(_extract(spark, folder)).select(
        *LINE_KEY, "x_text", "y_text").distinct()


def label_records(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.functions import label_sentence, tab_field

    lines = _extract(spark, folder)
    return lines.select(*LINE_KEY, label_sentence(tab_field("line", 0), tab_field("line", 1))
                        .alias("label")).distinct()


def transform_precheck(spark: SparkSession, folder: str) -> DataFrame:
    return ops.transform_precheck(_extract(spark, folder)).select(
        *LINE_KEY, "line", "reason").distinct()



# ------------------------------------------------------------------ jobs

def _scratch(spark: SparkSession, name: str) -> str:
    from coordmill.session import scratch_dir

    return scratch_dir(spark, name)


def etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the packaged ETL into fresh folders; the delivered rows with their
    source line."""
    from coordmill.plans import run_etl

    return run_etl(spark, _lines(spark, folder), transform_dir=_scratch(spark, "etl-transform"),
                   delivery_dir=_scratch(spark, "etl-delivery"),
                   extract_dir=_scratch(spark, "etl-extract"))


def etl_extract_stage(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.plans import run_extract_stage

    return run_extract_stage(_lines(spark, folder), _scratch(spark, "extract"))


def etl_transform_stage(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.plans import run_transform_stage

    return run_transform_stage(_extract(spark, folder), _scratch(spark, "transform"))


def keying_job(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.plans import run_keying

    return run_keying(spark, _lines(spark, folder), _scratch(spark, "keyed"),
                      rejected_dest=_scratch(spark, "keyed-rejected"))


def signal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict signal job: fails when any pair line holds a bad number."""
    from coordmill.plans import run_signal

    return run_signal(spark, _checked_lines(spark, folder), _scratch(spark, "signal"), strict=True,
                      rejected_dest=_scratch(spark, "signal-rejected"))


def signal_job_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.plans import run_signal

    return run_signal(spark, _lines(spark, folder), _scratch(spark, "signal"),
                      quarantine_dest=_scratch(spark, "signal-quarantine"))


def label_job(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.plans import run_labels

    return run_labels(spark, _micro(spark, folder), _scratch(spark, "labels"))


def etl_then_label(spark: SparkSession, folder: str) -> DataFrame:
    """ETL run, then the labelling job over every part of its delivery."""
    from coordmill.plans import etl_label_rows, run_etl, run_labels_on_folder

    delivery = _scratch(spark, "etl-delivery")
    rows = run_etl(spark, _lines(spark, folder), transform_dir=_scratch(spark, "etl-transform"),
                   delivery_dir=delivery)
    run_labels_on_folder(spark, delivery, _scratch(spark, "etl-labels"))
    return etl_label_rows(rows)


def keying_then_offsets(spark: SparkSession, folder: str) -> DataFrame:
    from coordmill.plans import run_keying_then_offsets

    return run_keying_then_offsets(spark, _lines(spark, folder), _scratch(spark, "keyed-files"),
                                   _scratch(spark, "keyed-offsets"))


# ------------------------------------------------------- positions and tracks


def _median_delivery(files: DataFrame):
    """A cutoff inside the delivery period: the median delivery time."""
    return files.agg(F.percentile_approx("delivered_at", 0.5).alias("t")).first()["t"]


def etl_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Three scheduled runs: files up to a cutoff, the rest, then nothing new."""
    from coordmill.plans.incremental import read_etl_delivery, run_etl_increment

    lines, files = _lines(spark, folder), src.export_files(spark, folder)
    table, state = _scratch(spark, "etl-table"), _scratch(spark, "etl-state")
    cutoff = _median_delivery(files)
    run_etl_increment(spark, lines, files, table, state, cutoff=cutoff)
    run_etl_increment(spark, lines, files, table, state)
    run_etl_increment(spark, lines, files, table, state)
    return read_etl_delivery(spark, table)


def signal_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the signal table from files delivered up to a cutoff, then merge
    the later files into it."""
    from coordmill.plans.incremental import merge_signal_table

    lines, files = _lines(spark, folder), src.export_files(spark, folder)
    cutoff = _median_delivery(files)
    early = files.where(F.col("delivered_at") <= F.lit(cutoff)).select("file_name")
    table, quarantine = _scratch(spark, "signal-table"), _scratch(spark, "signal-quarantine")
    merge_signal_table(spark, lines.join(early, "file_name", "left_semi"), table, quarantine)
    merged = merge_signal_table(spark, lines.join(early, "file_name", "left_anti"), table,
                                quarantine)
    return merged.select("x_key", "y_micro", "signal")


def signal_withdraw_survey(spark: SparkSession, folder: str, survey: str = "NB17-3D") -> DataFrame:
    """Build the signal table from all surveys, then withdraw one."""
    from coordmill.plans.incremental import merge_signal_table, withdraw_survey

    lines = src.export_lines(spark, folder)
    table, quarantine = _scratch(spark, "signal-table"), _scratch(spark, "signal-quarantine")
    merge_signal_table(spark, lines, table, quarantine)
    left = withdraw_survey(spark, lines, survey, table, _scratch(spark, "signal-left"), quarantine,
                           _scratch(spark, "quarantine-left"))
    return left.select("x_key", "y_micro", "signal")


def late_delivery_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose value changed when later files arrived."""
    from coordmill.plans.incremental import late_delivery_effect as effect

    return effect(_lines(spark, folder), src.export_files(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what several queries return, over
# views named after the landing tables.  Tests run it next to the Spark
# queries and compare results.  Built once from shared fragments.

_NUMBER_RE = r"^[\x00-\x20]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*$"


def _sql_value(token: str) -> str:
    raw = f"TRY_CAST(NULLIF(regexp_extract({token}, '{_NUMBER_RE}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


def _sql_micro(v: str) -> str:
    r = f"round(abs({v}) * 1e6)"
    m = f"CAST(sign({v}) * ({r} - CASE WHEN {r} / 1e6 > abs({v}) THEN 1 ELSE 0 END) AS BIGINT)"
    return f"CAST(((({m} + 2147483648) % 4294967296) + 4294967296) % 4294967296 - 2147483648 AS INTEGER)"


_SQL_CLASSIFIED = f"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM export_lines),
tok AS (SELECT file_name, line_no, line, string_split(rtrim(line, ' '), ' ') AS t FROM lines),
cls AS (SELECT file_name, line_no, line,
               CASE WHEN len(t) = 2 THEN t[1] END AS x_token,
               CASE WHEN len(t) = 2 THEN t[2] END AS y_token FROM tok),
num AS (SELECT *, {_sql_value('x_token')} AS x, {_sql_value('y_token')} AS y FROM cls),
pts AS (SELECT file_name, line_no, x, y, {_sql_micro('x')} AS x_micro, {_sql_micro('y')} AS y_micro,
               {_sql_micro('abs(x)')} AS x_key
        FROM num WHERE x IS NOT NULL AND y IS NOT NULL)"""

PAIR_LINES_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, x_token, y_token FROM cls WHERE x_token IS NOT NULL"""

REJECTED_LINES_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, line FROM cls WHERE x_token IS NULL"""

POINTS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no, x, y FROM pts"""

UNPARSABLE_PAIRS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no, line FROM num WHERE x_token IS NOT NULL AND (x IS NULL OR y IS NULL)"""

SCALED_POINTS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no, x_micro, y_micro FROM pts"""

KEYED_POINTS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no, x_key, y_micro FROM pts"""

POINT_SIGNALS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no, x_key, y_micro,
       abs(CAST(x_key AS BIGINT)) * CAST(y_micro AS BIGINT) AS signal FROM pts"""

PAIR_KEYS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no, CAST(x_key AS VARCHAR) || chr(9) || CAST(y_micro AS VARCHAR) AS pair_key
FROM pts"""

WRAPPED_POINTS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no, x, y, x_micro, y_micro FROM pts
WHERE abs(x) >= 2147.483648 OR abs(y) >= 2147.483648"""

_SQL_FIRSTS = """firsts AS (
  SELECT x_key, y_micro, file_name, line_no FROM pts
  QUALIFY row_number() OVER (PARTITION BY x_key ORDER BY file_name, line_no) = 1)"""

FIRST_PER_KEY_SQL = f"""WITH {_SQL_CLASSIFIED}, {_SQL_FIRSTS}
SELECT x_key, y_micro, file_name, line_no FROM firsts"""

KEYS_BY_TEXT_SQL = f"""WITH {_SQL_CLASSIFIED}, {_SQL_FIRSTS}
SELECT x_key, y_micro, CAST(row_number() OVER (ORDER BY CAST(x_key AS VARCHAR)) AS BIGINT) AS pos
FROM firsts"""

KEY_SIGNALS_SQL = f"""WITH {_SQL_CLASSIFIED}, {_SQL_FIRSTS}
SELECT x_key, y_micro, abs(CAST(x_key AS BIGINT)) * CAST(y_micro AS BIGINT) AS signal,
       CAST(row_number() OVER (ORDER BY CAST(x_key AS VARCHAR)) AS BIGINT) AS pos
FROM firsts"""

KEY_SIGNALS_UNRANKED_SQL = f"""WITH {_SQL_CLASSIFIED}, {_SQL_FIRSTS}
SELECT x_key, y_micro, abs(CAST(x_key AS BIGINT)) * CAST(y_micro AS BIGINT) AS signal
FROM firsts"""

# The strict jobs' input has the same form as the other export lines.
CHECKED_POINTS_SQL = POINTS_SQL.replace("export_lines", "export_lines_clean")
CHECKED_KEY_SIGNALS_SQL = KEY_SIGNALS_SQL.replace("export_lines", "export_lines_clean")

OTHER_SURVEYS_SIGNALS_SQL = KEY_SIGNALS_UNRANKED_SQL.replace(
    "FROM export_lines", "FROM (SELECT * FROM export_lines WHERE survey != 'NB17-3D')")

LATE_DELIVERY_EFFECT_SQL = f"""WITH {_SQL_CLASSIFIED},
arrivals AS (
  SELECT x_key, delivered_at, min({{'f': file_name, 'n': line_no, 'y': y_micro}}) AS first
  FROM pts JOIN export_files USING (file_name) GROUP BY ALL),
states AS (
  SELECT x_key, delivered_at, min(first) OVER (PARTITION BY x_key ORDER BY delivered_at) AS best FROM arrivals),
changes AS (
  SELECT x_key, delivered_at, best.y AS y,
         coalesce(best.y != lag(best.y) OVER (PARTITION BY x_key ORDER BY delivered_at), false) AS changed
  FROM states)
SELECT x_key, arg_min(y, delivered_at) AS first_y, arg_max(y, delivered_at) AS final_y,
       CAST(count(*) FILTER (changed) AS BIGINT) AS n_changes, max(delivered_at) FILTER (changed) AS last_changed_at
FROM changes GROUP BY x_key HAVING count(*) FILTER (changed) > 0"""

CONFLICTING_KEYS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT x_key, CAST(count(*) AS BIGINT) AS n_points, CAST(count(DISTINCT y_micro) AS BIGINT) AS n_values,
       min(y_micro) AS min_y, max(y_micro) AS max_y
FROM pts GROUP BY x_key HAVING count(DISTINCT y_micro) >= 2"""

HEAVY_KEYS_SQL = f"""WITH {_SQL_CLASSIFIED},
counts AS (SELECT x_key, CAST(count(*) AS BIGINT) AS n_points FROM pts GROUP BY x_key),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n_points DESC, x_key ASC) AS INTEGER) AS rank,
                  x_key, n_points FROM counts)
SELECT rank, x_key, n_points FROM ranked WHERE rank <= 100"""

FILE_LINE_AUDIT_SQL = f"""WITH {_SQL_CLASSIFIED},
per_file AS (
  SELECT file_name,
         count(*) AS n_lines,
         count(*) FILTER (WHERE x_token IS NULL) AS n_rejected,
         count(*) FILTER (WHERE x_token IS NOT NULL) AS n_pairs,
         count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_points,
         count(*) FILTER (WHERE x_token IS NOT NULL AND (x IS NULL OR y IS NULL)) AS n_bad,
         count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL
                          AND (abs(x) >= 2147.483648 OR abs(y) >= 2147.483648)) AS n_wrapped
  FROM num GROUP BY file_name)
SELECT f.file_name, f.survey,
       CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines, CAST(coalesce(n_rejected, 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(n_pairs, 0) AS BIGINT) AS n_pairs, CAST(coalesce(n_points, 0) AS BIGINT) AS n_points,
       CAST(coalesce(n_bad, 0) AS BIGINT) AS n_bad, CAST(coalesce(n_wrapped, 0) AS BIGINT) AS n_wrapped
FROM export_files f LEFT JOIN per_file p ON f.file_name = p.file_name"""

CRS_UNIT_CHECK_SQL = f"""WITH {_SQL_CLASSIFIED},
per_file AS (
  SELECT file_name, count(*) AS n_points,
         count(*) FILTER (WHERE abs(x) <= 180 AND abs(y) <= 90) AS n_degree_like
  FROM pts GROUP BY file_name),
coded AS (
  SELECT f.file_name, f.survey, f.crs,
         CASE WHEN regexp_matches(upper(regexp_replace(f.crs, '\\s+', '', 'g')), '^EPSG:[0-9]+$')
              THEN upper(regexp_replace(f.crs, '\\s+', '', 'g')) END AS crs_code,
         CAST(coalesce(p.n_points, 0) AS BIGINT) AS n_points,
         CAST(coalesce(p.n_degree_like, 0) AS BIGINT) AS n_degree_like
  FROM export_files f LEFT JOIN per_file p ON f.file_name = p.file_name),
units AS (
  SELECT *, CASE WHEN CAST(split_part(crs_code, ':', 2) AS INTEGER) = 4326 THEN 'degree'
                 WHEN CAST(split_part(crs_code, ':', 2) AS INTEGER) = 3857
                   OR CAST(split_part(crs_code, ':', 2) AS INTEGER) BETWEEN 32601 AND 32660
                   OR CAST(split_part(crs_code, ':', 2) AS INTEGER) BETWEEN 32701 AND 32760
                 THEN 'metre' END AS declared_unit,
            CASE WHEN n_points = 0 THEN NULL WHEN n_degree_like = n_points THEN 'degree'
                 ELSE 'metre' END AS inferred_unit
  FROM coded)
SELECT file_name, survey, crs, crs_code, declared_unit, n_points, n_degree_like, inferred_unit,
       CASE WHEN declared_unit IS NOT NULL AND inferred_unit IS NOT NULL
            THEN declared_unit <> inferred_unit END AS mismatch
FROM units"""

SURVEY_INGEST_SUMMARY_SQL = f"""WITH audit AS ({FILE_LINE_AUDIT_SQL})
SELECT a.survey, CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(*) FILTER (WHERE a.n_lines = 0) AS BIGINT) AS n_empty_files,
       CAST(sum(a.n_lines) AS BIGINT) AS n_lines, CAST(sum(a.n_rejected) AS BIGINT) AS n_rejected,
       CAST(sum(a.n_pairs) AS BIGINT) AS n_pairs, CAST(sum(a.n_points) AS BIGINT) AS n_points,
       CAST(sum(a.n_bad) AS BIGINT) AS n_bad, CAST(sum(a.n_wrapped) AS BIGINT) AS n_wrapped,
       CAST(count(*) FILTER (WHERE f.recorded_at IS NOT NULL
                             AND f.delivered_at > f.recorded_at + INTERVAL 30 DAY) AS BIGINT)
         AS n_late_files,
       CAST(count(*) FILTER (WHERE f.recorded_at IS NULL) AS BIGINT) AS n_unrecorded_files
FROM audit a JOIN export_files f ON a.file_name = f.file_name
GROUP BY a.survey"""

DISTINCT_EXPORT_LINES_SQL = """
SELECT DISTINCT file_name, line_no, line, survey FROM export_lines"""


def _sql_fields(table: str) -> str:
    return f"""lines AS (SELECT DISTINCT file_name, line_no, line FROM {table}),
parts AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS f FROM lines)"""


TSV_FIELDS_SQL = f"""WITH {_sql_fields('micro_lines')}
SELECT file_name, line_no, NULLIF(f[1], '') AS _c0, NULLIF(f[2], '') AS _c1, NULLIF(f[3], '') AS _c2
FROM parts"""

NAMED_FIELDS_SQL = f"""WITH {_sql_fields('extract_lines')}
SELECT file_name, line_no, NULLIF(f[1], '') AS x, NULLIF(f[2], '') AS y FROM parts"""

EXTRACT_LABELS_SQL = f"""WITH {_sql_fields('extract_lines')}
SELECT file_name, line_no,
       coalesce('pig processed output: key: ' || NULLIF(f[1], '') || '  value: ' || NULLIF(f[2], ''),
                'found null') AS label
FROM parts"""

MICRO_LABELS_SQL = f"""WITH {_sql_fields('micro_lines')}
SELECT file_name, line_no,
       coalesce('pig processed output: key: ' || NULLIF(f[1], '') || '  value: ' || NULLIF(f[2], ''),
                'found null') AS label
FROM parts"""

TRANSFORM_PRECHECK_SQL = f"""WITH {_sql_fields('extract_lines')},
v AS (SELECT *, {_sql_value('f[1]')} AS x, {_sql_value('f[2]')} AS y FROM parts)
SELECT file_name, line_no, line,
       CASE WHEN len(f) < 2 THEN 'fields' ELSE 'number' END AS reason
FROM v WHERE len(f) < 2 OR x IS NULL OR y IS NULL"""

ETL_LABELS_SQL = f"""WITH {_SQL_CLASSIFIED}
SELECT file_name, line_no,
       'pig processed output: key: ' || CAST(x_micro AS VARCHAR) || '  value: ' || CAST(y_micro AS VARCHAR)
         AS label
FROM pts"""

TRANSFORMED_EXTRACT_SQL = f"""WITH {_sql_fields('extract_lines')},
v AS (SELECT file_name, line_no, {_sql_value('f[1]')} AS x, {_sql_value('f[2]')} AS y FROM parts)
SELECT file_name, line_no, {_sql_micro('x')} AS x_micro, {_sql_micro('y')} AS y_micro FROM v"""

KEYED_LINE_OFFSETS_SQL = f"""WITH {_SQL_CLASSIFIED},
keyed AS (SELECT file_name, line_no,
                 CAST(x_key AS VARCHAR) || chr(9) || CAST(y_micro AS VARCHAR) AS line FROM pts)
SELECT file_name, line_no,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset,
       line
FROM keyed"""

#: Points of files without a coordinate reference whose projection block says degrees.
REPLAYED_POINTS_SQL = rf"""
WITH said AS (
  SELECT file_name, trim(regexp_replace(upper(line), '[ \t]+', ' ', 'g')) AS words FROM export_lines
  WHERE regexp_matches(line, '(?i)^[ \t]*(projection|units)([ \t]|$)')),
degrees AS (
  SELECT file_name FROM said GROUP BY file_name
  HAVING bool_or(words = 'PROJECTION GEOGRAPHIC') AND bool_or(words = 'UNITS DD')
     AND bool_and(words IN ('PROJECTION GEOGRAPHIC', 'UNITS DD')))
SELECT file_name, line_no, x AS lon, y AS lat FROM ({POINTS_SQL})
WHERE file_name IN (SELECT file_name FROM degrees) AND abs(x) <= 180 AND abs(y) <= 90
  AND file_name NOT IN (SELECT file_name FROM export_files WHERE regexp_replace(crs, '\s', '', 'g') <> '')
"""
