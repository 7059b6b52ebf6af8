"""DataFrame -> DataFrame operators."""

from coordmill.operators.audit import file_line_audit
from coordmill.operators.keys import (
    approx_distinct_keys,
    conflicting_keys,
    first_per_key,
    heavy_keys,
    key_counts,
    sort_by_text_key,
)
from coordmill.operators.lines import (
    classify_lines,
    filter_pairs,
    parse_points,
    parse_points_strict,
    project_positional,
    rejected_lines,
    transform_precheck,
    tsv_fields,
    unparsable_pairs,
)
from coordmill.operators.points import (
    canonical_points,
    composite_key,
    key_points,
    normalize_numbers,
    scale_points,
    signal_product,
    wrapped_points,
)
from coordmill.operators.rank import global_rank

__all__ = [
    "approx_distinct_keys", "canonical_points", "classify_lines", "composite_key",
    "conflicting_keys", "file_line_audit", "filter_pairs", "first_per_key", "global_rank",
    "heavy_keys", "key_counts", "key_points", "normalize_numbers", "parse_points",
    "parse_points_strict", "project_positional", "rejected_lines",
    "scale_points",
    "signal_product", "sort_by_text_key", "transform_precheck", "tsv_fields",
    "unparsable_pairs", "wrapped_points",
]
