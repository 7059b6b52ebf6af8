"""From raw documents to token ids, in five stages.

Each stage takes what the one before kept, as (spark, docs, tables_dir), and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.llm import bpe, decontaminate, ngram_join, quality, queries, secret_ledger, spans
from coordmill.llm.tables import read_table, stored
from coordmill.session import scratch_dir

#: Bits of a document's number that hold its place in the file; those above hold the file's number.
FILE_BITS = 36


def _rows(docs: DataFrame) -> DataFrame:
    """(row, doc): each document under a number of its own, as ids may repeat or be null.

    The number tells the file and the place in it, so every job finds the same
    one however it cuts the files into tasks.  ``docs`` must be read from Parquet files.
    """
    placed = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"),
                         F.struct(*docs.columns).alias("doc"))
    names = sorted(r["file"] for r in placed.select("file").distinct().collect())
    files = docs.sparkSession.createDataFrame([*enumerate(names)], "number long, file string")
    return placed.join(F.broadcast(files), "file").select(
        (F.shiftleft("number", FILE_BITS) + F.col("place")).alias("row"), "doc")


def _numbered_texts(rows: DataFrame, name: str = "doc_id") -> DataFrame:
    return rows.select(F.col("row").alias(name), F.col("doc.text").alias("text"))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.keep_good(docs, queries.quality_model(docs, read_table(spark, folder, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, null last."""
    rows = _rows(docs)
    order = rows.select("row", F.struct(F.col("doc.doc_id").isNull().alias("last"), F.col("doc.doc_id").alias("id"),
                                        F.col("row").alias("first")).alias("place"))
    groups = ngram_join.near_copies(_numbered_texts(rows)).select(F.col("doc_id").alias("row"), "component_id")
    groups = stored(groups.join(order, "row"), "groups")
    first = groups.groupBy("component_id").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(first, "component_id").where("row != kept.first").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item long enough not to be there by chance."""
    rows = _rows(docs)
    leaks = decontaminate.contaminated(_numbered_texts(rows), read_table(spark, folder, "benchmark")).where(
        F.col("n_words") >= decontaminate.LEAST_WORDS)
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by the name of their kind; ``n_chars`` follows the text."""
    rows = _rows(docs)
    found = secret_ledger.scan_all(_numbered_texts(rows, "path")).where(F.size("findings") > 0)
    text = F.when(F.col("findings").isNull(), F.col("doc.text")).otherwise(
        spans.replaced(F.col("doc.text"), F.col("findings")))
    length = F.when(F.col("findings").isNull(), F.col("doc.n_chars")).otherwise(F.length("masked"))
    masked = rows.join(found.withColumnRenamed("path", "row"), "row", "left").withColumn("masked", text)
    changed = {"text": F.col("masked"), "n_chars": length}
    return masked.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return bpe.encode(docs, queries.byte_bpe_file(), decoded=True).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("secret scan", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
