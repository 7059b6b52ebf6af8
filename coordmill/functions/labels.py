"""The fixed sentence the labelling job renders for each point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed parts of the label sentence; note the two blanks before "value:".
LABEL_PREFIX = "pig processed output: key: "
LABEL_MIDDLE = "  value: "
LABEL_NULL = "found null"


def label_sentence(x: Column, y: Column) -> Column:
    """``<prefix><x><middle><y>``, or ``found null`` when either field is null.

    ``concat`` propagates null, so a missing field falls through to the
    ``found null`` text instead of printing the word null.
    """
    return F.coalesce(F.concat(F.lit(LABEL_PREFIX), x, F.lit(LABEL_MIDDLE), y),
                      F.lit(LABEL_NULL))
