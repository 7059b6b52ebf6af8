"""Spans found in texts: an array of (start, rank, kind, end) in code points, in that order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def listed(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    A span that begins inside an earlier one widens that one.
    """
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        part = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                       F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(s["end"], done["at"]).alias("at"),
                        F.when(s["start"] < done["at"], done["parts"])
                        .otherwise(F.concat(done["parts"], part)).alias("parts"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, empty, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))))
