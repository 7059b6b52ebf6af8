"""Spelling variants: words of a corpus under the frequent word that they differ from by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Seen as binary vectors over (letter, occurrence), the letters of
near words differ in at most two places.  So of three parts of the alphabet at
least one holds the same letters in both words: its sorted letters are an exact
signature, and an equality join on signatures finds every near pair.  The join
key also holds the two thirds of the word that the one change leaves alone,
which keeps apart the many words that share a signature.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordmill.llm.tables import stored, texts

#: Letters a-z and U+00C0 to U+00FF stay, A-Z become small, all else parts words (Latin-1 bytes).
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: The alphabet dealt to three parts, frequent letters evenly.  Other characters belong to the first.
_ALPHABET = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
_PARTS = [_ALPHABET[k::3] for k in range(3)]
#: Different words that a task counts before it passes them on, about 50 MB.
KEPT_WORDS = 400_000


def letter_runs(text: str) -> list[bytes]:
    """Runs of letters in a text as Latin-1 bytes, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, text_col: str = "text") -> DataFrame:
    """(word, n): every word of ``shortest`` letters or more that occurs ``least`` times or more.

    Words are runs of a-z and U+00C0 to U+00FF in the whole texts, after A-Z
    became lower case.  A null or empty text has none; repeated rows count each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def taken() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= shortest]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                               pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py()))
                if len(counts) > KEPT_WORDS:
                    yield taken()
        yield taken()

    only_text = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (only_text.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def _signatures(word: Column) -> Column:
    """The word's letters of each part of the alphabet, sorted."""
    others = [word] * 3
    others[0] = F.regexp_replace(word, f"[{_PARTS[1]}{_PARTS[2]}]", "")
    others[1], others[2] = (F.regexp_replace(word, f"[^{part}]", "") for part in _PARTS[1:])
    return F.array(*[F.array_join(F.array_sort(F.split(letters, "")), "") for letters in others])


def _keys(word: Column, shorter: int) -> Column:
    """Join keys of a word whose partner has ``shorter`` letters less than it, or as many if 0.

    A change inside one third of the shorter word leaves the text before and
    after that third alone.
    """
    common = F.length(word) - shorter
    keys = []
    for third in range(3):
        before = F.floor(common * third / 3).cast("int")
        after = (common - F.floor(common * (third + 1) / 3)).cast("int")
        around = [F.substring(word, F.lit(1), before), F.substring(word, F.length(word) - after + 1, after)]
        keys += [F.xxhash64(F.lit(3 * third + part), common, *around, F.col("signatures")[part])
                 for part in range(3)]
    return F.array(*keys)


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): every pair of near words of (word, n), once.

    Keys are hashes, so pairs that they bring together are compared letter by letter.
    """
    signed = words.select("word", "n", _signatures(F.col("word")).alias("signatures"))
    alike = signed.select(F.explode(_keys(F.col("word"), 0)).alias("key"), "word", "n")
    longer = signed.select(F.explode(_keys(F.col("word"), 1)).alias("key"), "word", "n")
    left = alike.toDF("key", "a", "a_n")
    right = alike.withColumn("longer", F.lit(False)).union(longer.withColumn("longer", F.lit(True))).toDF(
        "key", "b", "b_n", "longer")
    return left.join(right, "key").where(
        (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    ).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of (word, form).

    Every step doubles the length of the way looked at.  The ways have no
    circle, because a form is more frequent than its word.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2,
                      text_col: str = "text") -> DataFrame:
    """Group the words of a corpus by spelling: (word, form, root, n, n_near, form_n).

    A word's ``form`` is its most frequent near word, of several the first in
    code-point order, if that occurs ``ratio`` times (more than 1) as often; else
    null.  ``root`` is the last word reached by going from form to form, the word
    itself if it has none.  ``n`` counts occurrences, ``n_near`` near words.
    An empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could go in circles")
    words = stored(word_counts(docs, shortest, least, text_col), "words")
    pairs = stored(near_pairs(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), "a_n", "b", "b_n").union(pairs.select("b", "b_n", "a", "a_n")).toDF(
        "word", "n", "near", "near_n")
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best")).alias("best")), "forms")
    judged = judged.select("word", "n", "n_near", F.col("best.form").alias("form"),
                           (-F.col("best.order")).alias("form_n"))
    roots = _roots(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
