"""Token ids of documents as ORC files in document order, and reading them back.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel.  Its row index and a Bloom filter on ``doc_id`` let a look-up of a
few documents skip the other stripes and row groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coordmill.llm.bpe import TEXT_BYTES, Pieces, byte_letters, id_lists
from coordmill.llm.tables import stored, text_chunks, texts

ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20),
               "compression": "zstd"}


#: Pieces of text that each worker keeps the ids of, about 130 MB.
KEPT_PIECES = 700_000


def _split_joined(ids: np.ndarray, starts: np.ndarray, skipped: int) -> list[bytes]:
    """Packed ids cut before each token that ``starts`` marks, without the first ``skipped`` of each part."""
    at = (4 * np.flatnonzero(starts[ids])).tolist()
    raw = ids.tobytes()
    return [raw[a + 4 * skipped:b] for a, b in zip(at, [*at[1:], len(raw)], strict=True)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = {byte: letter for letter, byte in byte_letters().items()}
    vocab = tokenizer.get_vocab()
    blanks, lines = np.zeros((2, max(vocab.values()) + 1), bool)
    blanks[[i for token, i in vocab.items() if token.startswith(letters[32])]] = True
    lines[vocab[letters[10]]] = True

    def each(strings: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in
                tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def encode(strings: list[str]) -> list[bytes]:
        """Strings without inner white space go to the library as one text, which is faster.

        Those with a leading blank follow each other directly, the others each after a line end.
        """
        out: dict[int, bytes] = {}
        visible = [k for k, x in enumerate(strings) if len(x.split()) == 1 and not x[-1].isspace()]
        for starts, before, chosen in (
                (blanks, "", [k for k in visible if strings[k][0] == " " and not strings[k][1].isspace()]),
                (lines, "\n", [k for k in visible if not strings[k][0].isspace()])):
            if chosen:
                joined = _split_joined(each([before + before.join([strings[k] for k in chosen])])[0], starts, len(before))
                if len(joined) == len(chosen):
                    out.update(zip(chosen, joined, strict=True))
        rest = [k for k in range(len(strings)) if k not in out]
        out.update((k, ids.tobytes()) for k, ids in zip(rest, each([strings[k] for k in rest]), strict=True))
        return [out[k] for k in range(len(strings))]

    return Pieces(encode, KEPT_PIECES, [t.content for t in tokenizer.get_added_tokens_decoder().values()])


def write_token_files(docs: DataFrame, vocab_file: str, dest: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write (doc_id, ids) of every whole text to ``dest`` in ascending ``doc_id``.

    ``end_id`` closes each document, so a null or empty text has that id alone.
    Texts, not ids, are ordered first: they are the smaller of the two.  ``dest``
    must not exist yet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocab_file)
        for batch in batches:
            for doc_ids, raw, at in text_chunks(batch, TEXT_BYTES):
                ids, at = encoder.ids(raw, at)
                closed = id_lists(np.insert(ids, at[1:], end_id), at + np.arange(len(at)))
                yield pa.RecordBatch.from_arrays([doc_ids, closed], ["doc_id", "ids"])

    ordered = texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "doc_id long, ids array<int>").write.options(**ORC_OPTIONS).orc(dest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) as written; filters on ``doc_id`` prune stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it.  Sums run within each
    file and over one total per file, so no task sees all documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = lists.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(crc, pa.int64()), batch.column(2)],
                ["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = (read_token_files(spark, path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, file string"))
    rows = stored(rows, "token-counts")
    before = lambda window: F.coalesce(
        F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"), F.min("doc_id").alias("first"))
    files = files.select("file", before(Window.orderBy("first", "file")).alias("file_start"))
    rows = rows.withColumn("start", before(Window.partitionBy("file").orderBy("doc_id")))
    return rows.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
