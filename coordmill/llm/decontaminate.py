"""Benchmark passages inside training documents, found despite substituted words.

Fixed masks pick some of the words in a window and skip the others, so a window
still gives the same hash when a skipped word was changed.  Hashes of documents
and benchmark items that meet name an alignment, along which all words of the
item are then compared.  Alignments a few words apart count together, as a word
that was added or dropped moves the rest of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coordmill.llm.tables import stored

#: Word positions that count in a window, one string per mask, all of one length.
MASKS = ("11010011", "11001101")
#: An item is found where this share of its words stand in place, and so many at least.
SHARE, LEAST_WORDS = 0.6, 8
#: A part of an item is found where that share of so many words in a row stand in place.
PART = 30
#: Most words by which alignments that count together are apart.
SHIFT = 8
#: Benchmark hashes are sent to every task up to this number (about 50 MB), else joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: runs of letters, marks and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, key: str) -> DataFrame:
    """(key, at, seed): each mask's hash at every position of ``words`` where its window fits."""
    windows = F.size("words") - len(MASKS[0]) + 1

    def hashes(mask: str) -> Column:
        picked = [k for k, c in enumerate(mask) if c == "1"]
        return F.transform(F.sequence(F.lit(0), windows - 1), lambda i: F.xxhash64(
            F.lit(mask), *[F.get("words", i + k) for k in picked]))

    return (rows.where(windows > 0)
            .select(key, windows.alias("windows"), F.posexplode(F.concat(*map(hashes, MASKS))).alias("at", "seed"))
            .select(key, (F.col("at") % F.col("windows")).alias("at"), "seed"))


def _in_place(place: Column, k: Column) -> Column:
    """Whether word ``k`` of ``item`` stands in ``words``, if the item begins at ``place``."""
    return F.coalesce(F.when(place + k >= 0, F.get("words", place + k)) == F.get("item", k), F.lit(False))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_words, n_matched, doc_word) for each item found in a document.

    An item is found as a whole or by a long part of it.  ``doc_word`` is the
    number of the document's word where the item begins, negative if its
    beginning is missing.  Of several places in one document the best counts,
    then the first.  Null texts hold nothing, and documents without an id aren't
    reported.  Items of fewer than eight words are found only where all their
    words stand in a row, which for very short ones may be chance.
    """
    every_item = stored(benchmark.where("item_id is not null")
                        .select("item_id", word_hashes(F.col("text")).alias("item")).distinct(), "benchmark-words")
    items = every_item.where(F.size("item") >= LEAST_WORDS)
    seeds = _seeds(items.withColumnRenamed("item", "words"), "item_id").withColumnRenamed("at", "item_at")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    around = Window.partitionBy("doc_id", "item_id").orderBy("place").rangeBetween(-SHIFT, SHIFT)
    hits = (_seeds(words, "doc_id").join(seeds, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("place")).distinct()
            .withColumn("near", F.array_remove(F.collect_list("place").over(around), F.col("place"))))

    place, near, every = F.col("place"), F.col("near"), F.sequence(F.lit(0), F.size("item") - 1)
    # Along another alignment a word counts only beside a second one, as single words meet by chance.
    moved = lambda q, k: _in_place(q, k) & (_in_place(q, k - 1) | _in_place(q, k + 1))
    matches = F.transform(every, lambda k: _in_place(place, k) | F.exists(near, lambda q: moved(q, k)))
    count = lambda flags: F.size(F.filter(flags, lambda x: x))
    part = F.exists(F.sequence(F.lit(1), F.greatest(F.size("item") - PART, F.lit(0)) + 1),
                    lambda k: count(F.slice("matches", k, PART)) >= SHARE * PART)
    first = (F.array_position("matches", True) - 1).cast("int")
    begin = F.when(_in_place(place, first), place).otherwise(F.get(F.filter(near, lambda q: moved(q, first)), F.lit(0)))
    found = (words.join(hits, "doc_id").join(items, "item_id").withColumn("matches", matches)
             .withColumn("n_matched", count(F.col("matches"))).withColumn("n_words", F.size("item"))
             .where((F.col("n_matched") >= LEAST_WORDS) & (
                 (F.col("n_matched") >= SHARE * F.col("n_words")) | ((F.col("n_matched") >= SHARE * PART) & part)))
             .select("doc_id", "item_id", "n_words", "n_matched", begin.alias("doc_word")))
    best = F.max(F.struct("n_matched", (-F.col("doc_word")).alias("early"), "n_words")).alias("best")
    found = found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.n_words", "best.n_matched", (-F.col("best.early")).alias("doc_word"))
    return _with_short_items(found, words, every_item.where(F.size("item") < LEAST_WORDS))


def _with_short_items(found: DataFrame, words: DataFrame, items: DataFrame) -> DataFrame:
    """Add exact copies of items too short for a mask, by one hash of all their words."""
    for (length,) in items.select(F.size("item")).distinct().where("size(item) > 0").collect():
        rows_of = lambda column, at: F.xxhash64(*[F.get(column, at + k) for k in range(length)])
        places = words.where(F.size("words") >= length).select("doc_id", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.size("words") - length), lambda i: rows_of("words", i))).alias("doc_word", "seed"))
        same = items.where(F.size("item") == length).select("item_id", rows_of("item", F.lit(0)).alias("seed"))
        found = found.union(places.join(same, "seed").where("doc_id is not null").groupBy("doc_id", "item_id").agg(
            F.min("doc_word").alias("doc_word")).select(
            "doc_id", "item_id", F.lit(length).alias("n_words"), F.lit(length).alias("n_matched"), "doc_word"))
    return found
