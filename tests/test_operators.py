"""Operators on hand-built rows: the sample export, edge cases and laws."""

import pytest
from pyspark.sql import functions as F

from coordmill import operators as ops
from sample import KEYED, LINES, SIGNALS, lines_df

# Odd lines: blanks in the wrong places, tabs, junk numbers, empty lines.
ODD = ["1 2", "1 2  ", "1 2\t", " 1 2", "1  2", "1\t2", "1 2 3", "", "abc def", " 1",
       "NaN 1", "Infinity 1", "1e400 1", "−4.0 1", "1,5 2", "*********** 3", "1.5 -2.5",
       "ARC  2", "-1 0 0 0 0 0 0", "EOS", "3000.0 -2147.483648", "﻿EXP  0 /x"]


def _tuples(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_sample_keying(spark):
    keyed = ops.key_points(ops.parse_points(lines_df(spark, LINES)))
    assert _tuples(keyed.orderBy("line_no"), "x_key", "y_micro") == KEYED


def test_sample_scaling_keeps_signs(spark):
    scaled = ops.scale_points(ops.parse_points(lines_df(spark, LINES)))
    got = _tuples(scaled.orderBy("line_no"), "x_micro", "y_micro")
    assert got == [(-k, v) for k, v in KEYED]


def test_sample_first_values_and_signals(spark):
    keyed = ops.key_points(ops.parse_points(lines_df(spark, LINES)))
    firsts = ops.signal_product(ops.first_per_key(keyed))
    got = sorted(_tuples(firsts, "x_key", "y_micro", "signal"), reverse=True)
    assert got == SIGNALS


def test_header_lines_are_rejected(spark):
    rejected = ops.rejected_lines(lines_df(spark, LINES))
    assert _tuples(rejected.orderBy("line_no"), "line_no") == [(1,), (2,), (3,)]


def test_pair_filter_laws(spark):
    lines = lines_df(spark, ODD + LINES)
    pairs = ops.filter_pairs(lines)
    rejected = ops.rejected_lines(lines)
    points = ops.parse_points(lines)
    bad = ops.unparsable_pairs(lines)
    all_nos = {r.line_no for r in lines.collect()}
    pair_nos = {r.line_no for r in pairs.collect()}
    rejected_nos = {r.line_no for r in rejected.collect()}
    assert pair_nos | rejected_nos == all_nos and not pair_nos & rejected_nos
    point_nos = {r.line_no for r in points.collect()}
    bad_nos = {r.line_no for r in bad.collect()}
    assert point_nos | bad_nos == pair_nos and not point_nos & bad_nos


def test_odd_lines_classified(spark):
    lines = lines_df(spark, ODD)
    kinds = dict(_tuples(ops.classify_lines(lines), "line", "kind"))
    assert kinds["1 2"] == kinds["1 2  "] == kinds["1 2\t"] == "point"
    assert kinds[" 1 2"] == kinds["1  2"] == kinds["1\t2"] == kinds["1 2 3"] == "rejected"
    assert kinds[""] == kinds["ARC  2"] == kinds["EOS"] == kinds["-1 0 0 0 0 0 0"] == "rejected"
    for line in ("abc def", " 1", "NaN 1", "Infinity 1", "1e400 1", "−4.0 1", "1,5 2",
                 "*********** 3"):
        assert kinds[line] == "bad", line
    tokens = dict(_tuples(ops.filter_pairs(lines), "line", "y_token"))
    assert tokens["1 2\t"] == "2\t"


def test_strict_parse_fails_on_a_bad_pair(spark):
    with pytest.raises(Exception, match="malformed pair line"):
        ops.parse_points_strict(lines_df(spark, ["1 2", "NaN 3"])).collect()
    # Non-pair lines never fail it.
    ok = ops.parse_points_strict(lines_df(spark, ["ARC  2", "", "1 2", "x y z"]))
    assert _tuples(ok, "x", "y") == [(1.0, 2.0)]


def test_wrapped_points(spark):
    lines = lines_df(spark, ["3000.0 -2147.483648", "1.5 2.5", "2147.483647 1", "1 2147.483648"])
    got = sorted(_tuples(ops.wrapped_points(ops.parse_points(lines)), "x", "x_micro", "y_micro"))
    assert got == [(1.0, 1000000, -2147483648), (3000.0, -1294967296, -2147483648)]


def test_first_value_is_earliest_line(spark):
    rows = [("b.e00", 1, "-1.5 9"), ("b.e00", 2, "1.5 2"), ("a.e00", 5, "7 3"),
            ("B.e00", 9, "7 4"), ("a.e00", 4, "-7 5")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    firsts = ops.first_per_key(ops.key_points(ops.parse_points(lines)))
    got = sorted(_tuples(firsts, "x_key", "y_micro", "file_name", "line_no"))
    # "B" sorts before "a" by code point; line 4 before line 5.
    assert got == [(1500000, 9000000, "b.e00", 1), (7000000, 4000000, "B.e00", 9)]


def test_first_value_ignores_copies(spark):
    rows = [("f", 1, "1 2"), ("f", 1, "1 2"), ("f", 2, "1 3")] * 50
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    firsts = ops.first_per_key(ops.key_points(ops.parse_points(lines.repartition(7))))
    assert _tuples(firsts, "x_key", "y_micro") == [(1000000, 2000000)]


def test_sort_by_text_key(spark):
    df = spark.createDataFrame([(9000000, 1), (10000000, 2), (-5, 3), (123, 4), (0, 5)],
                               "x_key int, y_micro int")
    got = _tuples(ops.sort_by_text_key(df).orderBy("pos"), "x_key", "pos")
    assert got == [(-5, 1), (0, 2), (10000000, 3), (123, 4), (9000000, 5)]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_rank_matches_brute_force(spark, partitions):
    import random

    random.seed(partitions)
    keys = random.sample(range(-10 ** 9, 10 ** 9), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(5)
    ranked = ops.global_rank(df, F.col("k").cast("string"), num_partitions=partitions)
    got = dict(_tuples(ranked, "k", "pos"))
    want = {k: i + 1 for i, k in enumerate(sorted(keys, key=str))}
    assert got == want


def test_conflicting_keys(spark):
    lines = lines_df(spark, ["1 2", "-1 3", "1 2", "2 5", "2 5", "3.0000001 1", "3.00000019 2"])
    got = _tuples(ops.conflicting_keys(ops.key_points(ops.parse_points(lines))).orderBy("x_key"),
                  "x_key", "n_points", "n_values", "min_y", "max_y")
    assert got == [(1000000, 3, 2, 2000000, 3000000), (3000000, 2, 2, 1000000, 2000000)]


def test_heavy_keys_ranks_and_ties(spark):
    texts = ["5 1"] * 3 + ["4 1"] * 3 + ["9 1"] * 5 + ["1 1"]
    lines = lines_df(spark, texts)
    got = _tuples(ops.heavy_keys(ops.key_points(ops.parse_points(lines)), top=3),
                  "rank", "x_key", "n_points")
    assert got == [(1, 9000000, 5), (2, 4000000, 3), (3, 5000000, 3)]


def test_heavy_keys_counts_each_line_once(spark):
    rows = [("f", 1, "5 1"), ("f", 1, "5 1"), ("f", 2, "5 1"), ("g", 1, "6 1")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = _tuples(ops.heavy_keys(ops.key_points(ops.parse_points(lines))), "x_key", "n_points")
    assert got == [(5000000, 2), (6000000, 1)]


def test_approx_distinct_keys_close_to_exact(spark):
    lines = spark.range(0, 50000).select(
        F.lit("f").alias("file_name"), F.col("id").alias("line_no"),
        F.concat((F.col("id") % 20000).cast("string"), F.lit(" 1")).alias("line"))
    est = ops.approx_distinct_keys(ops.key_points(ops.parse_points(lines))).first()[0]
    assert abs(est - 20000) <= 0.05 * 20000


def test_file_line_audit_counts_and_empty_files(spark):
    rows = [("a", 1, "EXP"), ("a", 2, "1 2"), ("a", 3, "NaN 2"), ("a", 3, "NaN 2"),
            ("a", 4, "3000 1"), ("b", 1, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    files = spark.createDataFrame([("a", "S1"), ("b", "S1"), ("c", "S2")],
                                  "file_name string, survey string")
    got = sorted(_tuples(ops.file_line_audit(lines, files), "file_name", "survey", "n_lines",
                         "n_rejected", "n_pairs", "n_points", "n_bad", "n_wrapped"))
    assert got == [("a", "S1", 4, 1, 3, 2, 1, 1), ("b", "S1", 1, 1, 0, 0, 0, 0),
                   ("c", "S2", 0, 0, 0, 0, 0, 0)]


def test_transform_precheck_reasons(spark):
    lines = lines_df(spark, ["1.5\t2.5", "1.5", "", "1.5\tNaN", "x\t1", "1\t2\t3", "\t1"])
    got = sorted(_tuples(ops.transform_precheck(lines), "line", "reason"))
    assert got == [("", "fields"), ("\t1", "number"), ("1.5", "fields"), ("1.5\tNaN", "number"),
                   ("x\t1", "number")]


def test_project_positional_and_fields(spark):
    lines = lines_df(spark, ["3\t4\t5", "6", "\t7", ""])
    got = _tuples(ops.project_positional(lines, {0: "x", 1: "y"}), "x", "y")
    assert got == [("3", "4"), ("6", None), (None, "7"), (None, None)]
    got3 = _tuples(ops.tsv_fields(lines, 3), "_c0", "_c1", "_c2")
    assert got3 == [("3", "4", "5"), ("6", None, None), (None, "7", None), (None, None, None)]


def test_normalize_numbers_idempotent(spark):
    lines = lines_df(spark, ["5\t-0.0", "1e7\t1e-4", " 8.20 \t-159.2450299939810", "x\t1", "1"])
    once = ops.normalize_numbers(lines)
    got = _tuples(once, "x_text", "y_text")
    assert got == [("5.0", "0.0"), ("1.0E7", "1.0E-4"), ("8.2", "-159.245029993981")]
    again = ops.normalize_numbers(once.select(
        "file_name", "line_no", F.concat_ws("\t", "x_text", "y_text").alias("line")))
    assert _tuples(again, "x_text", "y_text") == got


def test_composite_key_text(spark):
    df = spark.createDataFrame([(159245029, -74896900), (-2147483648, 0)], "x_key int, y_micro int")
    assert _tuples(ops.composite_key(df), "pair_key") == [("159245029\t-74896900",),
                                                          ("-2147483648\t0",)]


def test_crs_unit_check(spark):
    from coordmill.operators.audit import crs_unit_check

    rows = [("deg", 1, "-159.2 74.9"), ("deg", 2, "ARC  2"), ("utm", 1, "500000.5 7000000.25"),
            ("mixed", 1, "10 20"), ("mixed", 2, "300 20"), ("bad", 1, "NaN 1")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    files = spark.createDataFrame(
        [("deg", "S", "epsg : 4326"), ("utm", "S", "EPSG:32760"), ("mixed", "S", None),
         ("bad", "S", "EPSG:3857"), ("none", "S", "Epsg:999"), ("wrong", "S", "EPSG:4326")],
        "file_name string, survey string, crs string")
    lines = lines.unionByName(spark.createDataFrame([("wrong", 1, "3000.5 12")],
                                                    "file_name string, line_no long, line string"))
    got = {r.file_name: (r.crs_code, r.declared_unit, r.n_points, r.inferred_unit, r.mismatch)
           for r in crs_unit_check(lines, files).collect()}
    assert got == {
        "deg": ("EPSG:4326", "degree", 1, "degree", False),
        "utm": ("EPSG:32760", "metre", 1, "metre", False),
        "mixed": (None, None, 2, "metre", None),
        "bad": ("EPSG:3857", "metre", 0, None, None),
        "none": ("EPSG:999", None, 0, None, None),
        "wrong": ("EPSG:4326", "degree", 1, "metre", True),
    }


def test_survey_ingest_summary(spark):
    import datetime as dt

    from coordmill.operators.audit import survey_ingest_summary

    t = dt.datetime(2020, 1, 1)
    files = spark.createDataFrame(
        [("a", "S1", t, t + dt.timedelta(days=30)), ("b", "S1", t, t + dt.timedelta(days=31)),
         ("c", "S1", None, t), ("d", "S2", t, t)],
        "file_name string, survey string, recorded_at timestamp, delivered_at timestamp")
    rows = [("a", 1, "1 2"), ("a", 1, "1 2"), ("a", 2, "ARC  2"), ("b", 1, "3000 NaN"),
            ("d", 1, "5000 1")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.survey: tuple(r)[1:] for r in survey_ingest_summary(lines, files).collect()}
    # files, empty, lines, rejected, pairs, points, bad, wrapped, late, unrecorded
    assert got == {"S1": (3, 1, 3, 1, 2, 1, 1, 0, 1, 1), "S2": (1, 0, 1, 0, 1, 1, 0, 1, 0, 0)}
