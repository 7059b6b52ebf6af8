"""Library queries over the sf0.01 tables against the SQL stating their results."""

import os

import duckdb
import pytest
from coordmill.operators import parse_points_strict
from coordmill.plans import run_signal
from coordmill.sources import export_lines


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for name in ("export_lines", "export_lines_clean", "export_files", "extract_lines", "micro_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


DUCK_TYPES = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string",
              "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}


def test_strict_jobs_fail_on_lines_with_bad_numbers(spark, tables, tmp_folder):
    lines = export_lines(spark, tables)
    with pytest.raises(Exception, match="malformed pair line"):
        parse_points_strict(lines).collect()
    with pytest.raises(Exception, match="malformed pair line"):
        run_signal(spark, lines, os.path.join(tmp_folder, "signal"))
