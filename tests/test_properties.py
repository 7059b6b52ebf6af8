"""Results do not depend on partitioning, copies or line order in storage."""

from hypothesis import given, settings
from hypothesis import strategies as st

from coordmill import operators as ops
from coordmill.plans import etl_rows

numbers = st.sampled_from(["1", "-1", "1.5", "-1.5", "2.0000001", "2.00000019", "8.2", "-8.2",
                           "3000.0", "2147.483648", "NaN", "**", "1e400", "0.0000005"])
texts = st.one_of(st.builds(lambda a, b: f"{a} {b}", numbers, numbers),
                  st.sampled_from(["", "ARC  2", "EOS", " 1 2", "1  2", "1\t2", "1 2 3"]))
rows = st.lists(st.tuples(st.sampled_from(["a", "B", "c/d"]), st.integers(1, 30), texts),
                min_size=1, max_size=60)


def _canon(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _frame(spark, data, copies, partitions):
    # One text per (file, line): copies of a line are whole-row copies.
    unique = {(f, n): t for f, n, t in data}
    flat = [(f, n, t) for (f, n), t in unique.items()] * copies
    df = spark.createDataFrame(flat, "file_name string, line_no long, line string")
    return df.repartition(partitions)


def _firsts(df):
    return ops.first_per_key(ops.key_points(ops.parse_points(df)))


def _counts(df):
    return ops.key_counts(ops.key_points(ops.parse_points(df)))


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 3), st.integers(1, 9))
def test_first_values_independent_of_layout(spark, data, copies, partitions):
    base = _frame(spark, data, 1, 1)
    other = _frame(spark, data, copies, partitions)
    cols = ["x_key", "y_micro", "file_name", "line_no"]
    assert _canon(_firsts(base), cols) == _canon(_firsts(other), cols)
    assert _canon(_counts(base), ["x_key", "n_points"]) == _canon(_counts(other),
                                                                  ["x_key", "n_points"])
    cols = ["file_name", "line_no", "x_micro", "y_micro"]
    assert _canon(etl_rows(base), cols) == _canon(etl_rows(other), cols)
