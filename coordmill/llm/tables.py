"""Reading tables and cutting lineage, shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.session import scratch_dir
from coordmill.sources.tables import read_table

__all__ = ["read_table", "stored", "text_chunks", "texts", "partitions"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no
    recomputation of what came before.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of each row, a null text read as empty."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_chunks(batch: pa.RecordBatch, size: int = 1 << 20,
                rows: int = 60_000) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Cut a batch of (doc_id, text) into runs of whole texts of about ``size`` bytes.

    Yields the ids, the UTF-8 bytes of the run and each text's start in them
    (one more entry than texts).  A text longer than ``size`` is a run by itself.
    """
    ids = batch.column(0)
    text = batch.column(1).cast(pa.large_string())
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(ids):
        last = int(np.searchsorted(at, at[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(ids))
        yield ids[first:last], raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last
