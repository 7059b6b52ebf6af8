"""Each operator of this package over a folder of tables, as a function of (spark, tables_dir).

Results carry ids, counts and digests in place of whole texts, so they can be
compared between runs and systems; the operators return the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coordmill.llm import (bpe, decontaminate, disclosure, html_text, ngram_join, quality, secret_ledger,
                           source_audit, spans, token_files, url_rules)
from coordmill.llm.tables import read_table
from coordmill.session import scratch_dir


def byte_bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_texts(read_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and the terms that disclose it, per document."""
    found = disclosure.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[spans.count(F.col("base"), kind).alias(f"n_{kind}") for kind in disclosure.KINDS],
        F.sha2(spans.listed(F.col("base")), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 0.75 or more Jaccard similarity of five-word shingles."""
    return ngram_join.near_copies(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = F.col("findings")
    return secret_ledger.scan_all(docs).select(
        F.col("path").alias("doc_id"), *[spans.count(found, r[0]).alias(f"n_{r[0]}") for r in secret_ledger.RULES],
        F.sha2(spans.listed(found), 256).alias("base_sha256"), spans.listed(found).alias("spans"))


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit on the labelled documents that aren't held out."""
    return quality.train(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.encode(read_table(spark, folder, "documents"), byte_bpe_file(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files and return where each document's ids lie."""
    dest = scratch_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), byte_bpe_file(), dest)
    return token_files.token_index(spark, dest)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: Which pages may be fetched: (host, path, verdict), the longest fitting rule counts.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which terms."""
    return source_audit.source_divergence(read_table(spark, folder, "documents"))
