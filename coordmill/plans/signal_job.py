"""The signal job: one row per coordinate key with its first value and the
exact product of key and value, written in key-text order.

Plan: a narrow scan stage (pair filter, parse, key), a partial aggregate that
keeps the earliest line per key inside each map task (so a hot key leaves each
task as a single row), one hash exchange on the key, the final aggregate, then
a distributed rank on the key text (range exchange on one row per key).

Two failure policies for pair lines whose numbers don't parse:
* strict - the first such line fails the job;
* quarantine - such lines are written to a quarantine table and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.operators import (
    composite_key,
    first_per_key,
    key_points,
    parse_points,
    parse_points_strict,
    signal_product,
    sort_by_text_key,
    unparsable_pairs,
)
from coordmill.operators.lines import BAD, POINT, REJECTED, bad_pair_check
from coordmill.sources import write_tsv
from coordmill.sources.sinks import check_destination

LINE_KEY = ("file_name", "line_no")


def keyed_points(lines: DataFrame, strict: bool) -> DataFrame:
    """Keyed points; with ``strict`` a malformed pair line raises."""
    points = parse_points_strict(lines) if strict else parse_points(lines)
    return key_points(points)


def key_signals(keyed: DataFrame) -> DataFrame:
    """``x_key, y_micro, signal, file_name, line_no``: the earliest line of
    each key in source order and its exact product."""
    firsts = first_per_key(keyed)
    return signal_product(firsts).select("x_key", "y_micro", "signal", *LINE_KEY)


def write_quarantine(lines: DataFrame, dest: str, mode: str = "overwrite") -> None:
    """Write pair lines with a bad number to ``dest`` as a parquet table."""
    (unparsable_pairs(lines).select(*LINE_KEY, "line").distinct()
     .write.mode(mode).parquet(dest))


def run_signal(spark: SparkSession, lines: DataFrame, dest: str, strict: bool = True,
               quarantine_dest: str | None = None,
               rejected_dest: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Write ``x_key TAB y_micro TAB signal`` lines ordered by key text to
    ``dest`` (replacing it) and return ``x_key, y_micro, signal, pos``.

    ``quarantine_dest`` switches to the quarantine policy: pair lines with a
    bad number are written there as a table instead of failing the job.
    ``rejected_dest`` reports non-pair lines as a table.  When either is
    asked for, lines are classified once and the outputs share that pass.
    ``source_dir``, when the lines come from a folder, guards it against the
    output folders.
    """
    from coordmill.plans.keying import classified_once

    if source_dir is not None:
        for out in (dest, quarantine_dest, rejected_dest):
            if out is not None:
                check_destination(spark, source_dir, out)

    if quarantine_dest is not None:
        strict = False
    reports = tuple(kind for kind, out in ((BAD, quarantine_dest), (REJECTED, rejected_dest))
                    if out is not None)
    classified = None
    if reports:
        classified = classified_once(lines, reports + ((BAD,) if strict else ()))
        if strict:
            checked = classified.where(F.col("kind") != REJECTED).withColumn(
                "_check_text", F.col("line")).where(bad_pair_check()).drop("_check_text")
            points = checked
        else:
            points = classified.where(F.col("kind") == POINT)
        keyed = key_points(points)
    else:
        keyed = keyed_points(lines, strict)
    try:
        signals = key_signals(keyed).select("x_key", "y_micro", "signal")
        ranked = sort_by_text_key(signals)
        # Output lines are the composite key (key TAB value) and the signal.  The
        # ranked rows come range-partitioned and sorted by key text, so part files
        # written in partition order are already in key-text order.
        write_tsv(composite_key(ranked).sortWithinPartitions("pos"), dest, ["pair_key", "signal"],
                  mode="overwrite")
        if classified is not None:
            for kind, out in ((BAD, quarantine_dest), (REJECTED, rejected_dest)):
                if out is not None:
                    (classified.where(F.col("kind") == kind).select(*LINE_KEY, "line").distinct()
                     .write.mode("overwrite").parquet(out))
    finally:
        if classified is not None:
            classified.unpersist()
    return ranked.select("x_key", "y_micro", "signal", "pos")
