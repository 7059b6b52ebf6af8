"""Batch jobs composed from operators, sources and sinks."""

from coordmill.plans.etl import (
    etl_rows,
    extract_rows,
    run_etl,
    run_extract_stage,
    run_transform_stage,
    transform_rows,
)
from coordmill.plans.incremental import merge_signal_table, run_etl_increment
from coordmill.plans.keying import keyed_rows, run_keying, run_keying_then_offsets
from coordmill.plans.labels import etl_label_rows, label_rows, run_labels, run_labels_on_folder
from coordmill.plans.offsets import run_offsets
from coordmill.plans.signal_job import key_signals, run_signal

__all__ = [
    "etl_label_rows", "etl_rows", "extract_rows", "key_signals", "keyed_rows", "label_rows",
    "merge_signal_table", "run_etl", "run_etl_increment", "run_extract_stage", "run_keying",
    "run_keying_then_offsets", "run_labels", "run_labels_on_folder", "run_offsets",
    "run_signal", "run_transform_stage", "transform_rows",
]
