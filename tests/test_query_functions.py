"""Query functions over a small folder of tables the test writes."""

import math
import os

import pytest

from coordmill import queries as q


@pytest.fixture
def tables(spark, tmp_folder):
    lines = [("S/a.e00", 1, "EXP  0 /x", "S"), ("S/a.e00", 2, "-0.0 1.5", "S"),
             ("S/a.e00", 2, "-0.0 1.5", "S"), ("S/a.e00", 3, "3000.0 -0.0", "S"),
             ("S/a.e00", 4, "NaN 1", "S"), ("S/b.e00", 1, "", "S")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string, survey string") \
        .write.parquet(os.path.join(tmp_folder, "export_lines.parquet"))
    return tmp_folder


def test_points_keep_negative_zero(spark, tables):
    rows = sorted(tuple(r) for r in q.parse_points(spark, tables).collect())
    assert len(rows) == 2
    assert math.copysign(1.0, rows[0][2]) == -1.0 and rows[0][:2] == ("S/a.e00", 2)
    wrapped = q.wrapped_points(spark, tables).collect()
    assert len(wrapped) == 1 and math.copysign(1.0, wrapped[0].y) == -1.0
    assert wrapped[0].x_micro == -1294967296 and wrapped[0].y_micro == 0


def test_copies_counted_once(spark, tables):
    assert q.filter_pairs(spark, tables).count() == 3
    assert q.rejected_lines(spark, tables).count() == 2
    assert q.unparsable_pairs(spark, tables).count() == 1
    heavy = [tuple(r) for r in q.heavy_keys(spark, tables).collect()]
    # Tied counts rank by key ascending; the wrapped key is negative.
    assert heavy == [(1, -1294967296, 1), (2, 0, 1)]
