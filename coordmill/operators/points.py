"""Point-level operators: canonical text, exact scaling, keys and products.

All are narrow, row-wise and JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordmill.functions import (
    canonical_text,
    exact_product,
    micro,
    number_value,
    wraps,
)


def normalize_numbers(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rewrite tab fields one and two in canonical double notation.

    Lines whose first two fields are not both finite numbers are dropped.
    Canonical input comes out unchanged, so the operator is idempotent.
    """
    from coordmill.operators.lines import with_columns_once

    parts = F.split(F.col(line), "\t", -1)
    out = with_columns_once(lines, {"_x": number_value(F.get(parts, 0)),
                                    "_y": number_value(F.get(parts, 1))}).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    return (out.withColumn("x_text", canonical_text("_x"))
            .withColumn("y_text", canonical_text("_y"))
            .drop("_x", "_y"))


def canonical_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``x_text``/``y_text``: canonical text of parsed doubles."""
    return points.withColumn("x_text", canonical_text(x)).withColumn("y_text", canonical_text(y))


def scale_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Signed micro-units of both coordinates as 32-bit ints."""
    return points.withColumn("x_micro", micro(x)).withColumn("y_micro", micro(y))


def key_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``x_key`` from the absolute longitude, ``y_micro`` signed; x and -x
    share a key."""
    return points.withColumn("x_key", micro(F.abs(F.col(x)))).withColumn("y_micro", micro(y))


def signal_product(keyed: DataFrame, key: str = "x_key", value: str = "y_micro") -> DataFrame:
    """``signal = |key| * value`` exact in 64 bits, row by row."""
    return keyed.withColumn("signal", exact_product(key, value))


def composite_key(keyed: DataFrame, key: str = "x_key", value: str = "y_micro") -> DataFrame:
    """``pair_key = key TAB value`` as decimal text."""
    return keyed.withColumn(
        "pair_key", F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")))


def wrapped_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Points whose micro-units overflow 32 bits (|x| or |y| >= 2147.483648),
    typically projected metres mistaken for degrees, with the wrapped values."""
    return scale_points(points.where(wraps(x) | wraps(y)), x, y)

