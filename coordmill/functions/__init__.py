"""Column expressions used by every job.  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from coordmill.functions.labels import label_sentence
from coordmill.functions.numbers import (
    MICRO_LIMIT,
    WRAP_THRESHOLD,
    canonical_text,
    exact_product,
    is_valid_number,
    micro,
    micro_unwrapped,
    number_value,
    wraps,
)
from coordmill.functions.text import (
    is_pair,
    pair_text,
    strip_line_end,
    tab_field,
    tab_field_count,
    x_token,
    y_token,
)

__all__ = [
    "MICRO_LIMIT", "WRAP_THRESHOLD", "canonical_text", "exact_product", "is_pair",
    "is_valid_number", "label_sentence", "micro", "micro_unwrapped", "number_value",
    "pair_text", "strip_line_end", "tab_field", "tab_field_count", "wraps", "x_token",
    "y_token",
]
