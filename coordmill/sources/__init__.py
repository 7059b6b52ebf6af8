"""Sources and sinks: landing tables, text folders, tab-separated I/O, publishing."""
from coordmill.sources.tables import (
    dedupe_export_lines,
    distinct_lines,
    export_files,
    export_lines,
    extract_lines,
    micro_lines,
    read_table,
)

__all__ = [
    "dedupe_export_lines", "distinct_lines", "export_files", "export_lines", "extract_lines",
    "micro_lines",
    "read_table",
]
