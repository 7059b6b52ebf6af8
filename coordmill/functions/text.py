"""Tokenising coordinate lines and tab-separated fields.

Pair rule: drop trailing U+0020 blanks, split at every single blank and keep
empty tokens; a coordinate line has exactly two tokens.  A leading blank, a
double blank or a tab in place of the blank therefore gives a token count other
than two (or an empty token), which is how headers such as ``ARC  2`` are
rejected.  The rule is expressed without materialising token arrays: after the
trailing blanks are gone, a line is a pair exactly when it holds one blank, and
the text before and after that blank are the two tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = " "
TAB = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_text(line: Column | str) -> Column:
    """The line without trailing U+0020 blanks (``rtrim`` removes only U+0020)."""
    return F.rtrim(_col(line))


def x_token(line: Column | str) -> Column:
    """Text before the first blank of the right-trimmed line."""
    return F.substring_index(pair_text(line), BLANK, 1)


def y_token(line: Column | str) -> Column:
    """Text after the last blank of the right-trimmed line."""
    return F.substring_index(pair_text(line), BLANK, -1)


def is_pair(line: Column | str) -> Column:
    """True when the right-trimmed line splits into exactly two tokens.

    With exactly one blank, first token + blank + last token spells the whole
    line; with more blanks the two outer tokens are shorter than that, and with
    none ``substring_index`` returns the whole line twice.
    """
    t = pair_text(line)
    return (F.instr(t, BLANK) > 0) & (
        F.length(x_token(line)) + F.length(y_token(line)) + F.lit(1) == F.length(t))


def tab_field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a tab-separated line, verbatim.

    Empty or missing fields are null, matching a schemaless positional loader.
    """
    parts = F.split(_col(line), TAB, -1)
    return F.nullif(F.get(parts, index), F.lit(""))


def tab_field_count(line: Column | str) -> Column:
    """Number of tab-separated fields (an empty line has one empty field)."""
    return F.size(F.split(_col(line), TAB, -1))


def strip_line_end(raw: Column | str) -> Column:
    """Remove the carriage return a CRLF file leaves when lines are cut at LF."""
    r = _col(raw)
    return F.when(F.endswith(r, F.lit("\r")), F.substr(r, F.lit(1), F.length(r) - 1)
                  ).otherwise(r)
