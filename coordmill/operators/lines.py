"""Line-level operators: the pair filter and number parsing.

Every operator takes a DataFrame with a ``line`` column and passes the other
columns (``file_name``, ``line_no``, ...) through, so source order survives.
They are narrow transformations: no shuffle, one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordmill.functions import is_pair, number_value, tab_field, tab_field_count, x_token, y_token
from coordmill.functions.numbers import decimal_value, finite
from coordmill.functions.text import pair_text

# Line kinds produced by :func:`classify_lines`.
REJECTED = "rejected"   # not a two-token line (headers, markers, empty, malformed)
BAD = "bad"             # two tokens, at least one is not a finite number
POINT = "point"         # two tokens, both finite numbers


def with_columns_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, so the expression (here: tokenising and number parsing) runs
    a second time inside the filter.  Emitting the values from a one-element
    ``inline`` generator makes them generator output, which filters are not
    pushed through; the generator stays inside whole-stage code generation.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in cols.items()]))
    return df.select("*", F.inline(packed))


def tokenize(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``x_token``/``y_token``: the two tokens of a pair line, null for
    every other line.

    The line is cut once; whether it is a pair (see ``is_pair``) then follows from the sizes.
    """
    cut = with_columns_once(lines, {"x_token": x_token(line), "y_token": y_token(line),
                                    "_bytes": F.octet_length(pair_text(line))})
    pair = F.octet_length("x_token") + F.octet_length("y_token") + F.lit(1) == F.col("_bytes")
    return cut.withColumns({c: F.when(pair, F.col(c)) for c in ("x_token", "y_token")}).drop("_bytes")


def _with_values(pairs: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` as ``number_value`` gives them, with each token read once."""
    read = with_columns_once(pairs, {"x": decimal_value("x_token"), "y": decimal_value("y_token")})
    return read.withColumns({c: finite(c) for c in ("x", "y")})


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``x_token``, ``y_token`` (null unless a pair line), ``x``, ``y``
    (null unless a point) and ``kind`` (rejected / bad / point)."""
    out = _with_values(tokenize(lines, line))
    kind = (F.when(F.col("x_token").isNull(), F.lit(REJECTED))
            .when(F.col("x").isNull() | F.col("y").isNull(), F.lit(BAD))
            .otherwise(F.lit(POINT)))
    return out.withColumn("kind", kind)


def filter_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Keep lines of exactly two blank-separated tokens; the tokens verbatim."""
    return tokenize(lines, line).where(F.col("x_token").isNotNull())


def rejected_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines :func:`filter_pairs` drops, text unchanged."""
    return lines.where(~is_pair(line))


def parse_points(lines: DataFrame, line: str = "line") -> DataFrame:
    """Pair lines whose two tokens are finite numbers, as doubles ``x``, ``y``.

    Malformed or non-finite pairs are dropped silently.
    """
    return _with_values(filter_pairs(lines, line)).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())


def bad_pair_check(x_col: str = "x", y_col: str = "y", what: str = "pair line"):
    """Filter condition that passes good rows and raises on the first bad one.

    Used as a ``where`` condition (not a projected column) so it cannot be
    pruned away when the projected values are not needed.
    """
    good = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    return F.when(good, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: "),
                               F.coalesce(F.col("_check_text"), F.lit("")))))


def parse_points_strict(lines: DataFrame, line: str = "line") -> DataFrame:
    """Like :func:`parse_points`, but one malformed pair line fails the job.

    Non-pair lines are dropped and never fail it.
    """
    parsed = _with_values(filter_pairs(lines, line)).withColumn("_check_text", F.col(line))
    return parsed.where(bad_pair_check()).drop("_check_text")


def unparsable_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Pair lines with at least one token that is not a finite number: exactly
    the lines that make strict jobs fail."""
    return _with_values(filter_pairs(lines, line)).where(
        F.col("x").isNull() | F.col("y").isNull())


def project_positional(lines: DataFrame, names: dict[int, str], line: str = "line") -> DataFrame:
    """Name tab-separated fields by position, e.g. ``{0: "x", 1: "y"}``.

    Fields are verbatim text; empty or missing fields are null; unnamed fields
    are dropped.
    """
    out = lines
    for index, name in sorted(names.items()):
        out = out.withColumn(name, tab_field(line, index))
    return out


def tsv_fields(lines: DataFrame, n: int, line: str = "line", prefix: str = "_c") -> DataFrame:
    """Positional string fields ``_c0 .. _c{n-1}`` of tab-separated lines."""
    return project_positional(lines, {i: f"{prefix}{i}" for i in range(n)}, line)


def transform_precheck(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that would fail the strict transform stage, with a reason.

    ``fields`` when a line has fewer than two tab-separated fields; ``number``
    when field one or two is not a finite number.  No rows means the stage will
    succeed.
    """
    parts = F.split(F.col(line), "\t", -1)
    reason = (F.when(tab_field_count(line) < 2, F.lit("fields"))
              .when(number_value(F.get(parts, 0)).isNull()
                    | number_value(F.get(parts, 1)).isNull(), F.lit("number")))
    return with_columns_once(lines, {"reason": reason}).where(F.col("reason").isNotNull())
