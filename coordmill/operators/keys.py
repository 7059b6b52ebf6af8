"""Per-key operators on keyed points (``x_key``, ``y_micro``, source order).

Skew: one key (a survey's base-station point) can hold a large share of all
points.  Every aggregate here runs with map-side partial aggregation, so a hot
key is collapsed to one row per map partition before the shuffle; no operator
collects a key's points into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coordmill.operators.rank import global_rank


def first_per_key(keyed: DataFrame, key: str = "x_key", value: str = "y_micro",
                  order: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per key holding the value of its earliest row in ``order``.

    Nothing is summed.  ``min`` over a struct that leads with the order columns
    picks the earliest row; it is idempotent, so repeated copies of a line need
    no de-duplication first.  Output: key, value, then the order columns.
    """
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"))
    firsts = keyed.groupBy(key).agg(F.min(packed).alias("_first"))
    return firsts.select(F.col(key), F.col("_first._value").alias(value),
                         *[F.col(f"_first.{c}").alias(c) for c in order])


def key_text_order(key: str = "x_key"):
    """Sort expression ordering keys by their decimal text (code points)."""
    return F.col(key).cast("string")


def sort_by_text_key(rows: DataFrame, key: str = "x_key", out: str = "pos") -> DataFrame:
    """Rank rows by the key's decimal text: ``10000000`` precedes ``9000000``
    and negative keys come first.  Keys must be distinct."""
    return global_rank(rows, key_text_order(key), out)


def distinct_points(keyed: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """One row per source line (copies of a line are identical rows)."""
    return keyed.select(*cols).distinct()


def conflicting_keys(keyed: DataFrame, key: str = "x_key", value: str = "y_micro") -> DataFrame:
    """Keys whose points carry two or more distinct values.

    ``n_points`` counts source lines, ``n_values`` distinct values.  Two
    partial aggregations: first per (key, value), then per key.
    """
    lines = distinct_points(keyed, ("file_name", "line_no", key, value))
    per_value = lines.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(key).agg(
        F.sum("_n").alias("n_points"), F.count(F.lit(1)).alias("n_values"),
        F.min(value).alias("min_y"), F.max(value).alias("max_y"))
    return per_key.where(F.col("n_values") >= 2)


def key_counts(keyed: DataFrame, key: str = "x_key") -> DataFrame:
    """Number of source lines per key.

    The filter has every value computed, so one out of range fails the job
    although no value is counted.
    """
    keyed = keyed.where(F.col("y_micro").isNotNull())
    lines = distinct_points(keyed, ("file_name", "line_no", key))
    return lines.groupBy(key).agg(F.count(F.lit(1)).alias("n_points"))


def heavy_keys(keyed: DataFrame, top: int = 100, key: str = "x_key") -> DataFrame:
    """The ``top`` keys with most points, ranked 1.. by count descending, ties
    by key ascending.  The limit is the report itself (a top-k), computed as a
    per-partition top-k merged on one task, so only ``top`` rows per partition
    move."""
    counts = key_counts(keyed, key)
    leaders = counts.orderBy(F.desc("n_points"), F.asc(key)).limit(top)
    w = Window.orderBy(F.desc("n_points"), F.asc(key))
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), key, "n_points")


def approx_distinct_keys(keyed: DataFrame, key: str = "x_key", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct keys: one partial
    sketch per partition, merged once, so it costs no shuffle of the keys."""
    return keyed.agg(F.approx_count_distinct(key, rsd).cast("long").alias("n_keys"))
