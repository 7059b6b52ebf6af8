import os
import tempfile

import pytest

import corpus_pipeline

WORDS = [f"word{k}" for k in range(40)]
ITEM = " ".join(f"term{k}" for k in range(20))


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp()
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with repeated and null ids and a column named as an operator's own."""
    text = " ".join(WORDS)
    # The credential is made up for the test.
    rows = [(3, text), (2, text), (2, text), (None, text), (4, "before " + ITEM), (None, ITEM), (5, None), (5, ""),
            (6, "é token: abcdefghij end"), (6, "nothing here"), (None, "token: abcdefghij")]
    path = os.path.join(tempfile.mkdtemp(), "docs")
    spark.createDataFrame([(i, t, "en", "web", None, k) for k, (i, t) in enumerate(rows)],
                          "doc_id long, text string, lang string, source string, n_chars long, row long").write.parquet(path)
    return spark.read.parquet(path)


def rows_kept(result):
    return sorted(r["row"] for r in result.collect())


def test_numbers_do_not_depend_on_how_files_are_cut(spark):
    path = os.path.join(tempfile.mkdtemp(), "docs")
    spark.range(0, 40, 1, 4).selectExpr("id AS doc_id").write.parquet(path)
    size, found = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(size)
    try:
        for most in ("1k", "128m"):
            spark.conf.set(size, most)
            spark.conf.set("spark.sql.files.minPartitionNum", "1")
            found.append({r["row"]: r["doc"]["doc_id"] for r in corpus_pipeline._rows(spark.read.parquet(path)).collect()})
    finally:
        spark.conf.set(size, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1] and len(found[0]) == 40


def test_one_copy_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_copy(spark, docs, folder)
    assert kept.columns == docs.columns
    found = rows_kept(kept)
    assert found[0] in (1, 2) and found[1:] == [4, 6, 7, 8, 9, 10]


def test_documents_with_benchmark_items_go(spark, docs, folder):
    kept = corpus_pipeline.drop_benchmark(spark, docs, folder)
    assert kept.columns == docs.columns and rows_kept(kept) == [0, 1, 2, 3, 6, 7, 8, 9, 10]


def test_secrets_are_masked_in_their_own_row(spark, docs, folder):
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    got = {r["row"]: (r.text, r.n_chars) for r in masked.collect()}
    assert masked.columns == docs.columns and len(got) == masked.count() == 11
    assert got[8] == ("é [ASSIGN] end", 14) and got[10] == ("[ASSIGN]", 8)
    assert got[9] == ("nothing here", None) and got[6] == (None, None)


def test_stages_take_an_empty_table(spark, docs, folder):
    for stage in (corpus_pipeline.keep_one_copy, corpus_pipeline.drop_benchmark, corpus_pipeline.mask_secrets):
        assert stage(spark, docs.limit(0), folder).count() == 0
