"""How the word use of each source differs from the other sources of its language.

The vocabulary of a language, the terms found in enough documents, becomes a
minimal acyclic transducer with the terms' places in sorted order.  The texts
are streamed through it once more, which counts only kept terms and names them
by short numbers.  Those numbers also settle ties, as their order is that of the terms.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coordmill.llm.tables import stored
from coordmill.llm.transducer import Transducer
from coordmill.operators.rank import global_rank

#: Letters a-z and all bytes beyond ASCII stay, A-Z become small, all else parts terms.
_TERM_BYTES = bytes(b if 97 <= b <= 122 or b >= 0x80 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Shares are whole numbers of this size, so that all arithmetic is exact.
WHOLE = 1_000_000_000
#: Counts that a task gathers before it passes them on, about 100 MB.
KEPT_COUNTS = 800_000
#: Terms of one transducer, and bytes of transducers that go to every task at once.
TERMS_PER_TRANSDUCER = 200_000
BYTES_PER_PASS = 64 << 20
#: Terms whose counts in all sources are compared in one task.
TERMS_PER_BLOCK = 4096


def terms(text: str) -> list[bytes]:
    """Terms of a text in UTF-8: runs of letters and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_TERM_BYTES).split()


def vocabulary(docs: DataFrame, least: int) -> DataFrame:
    """(lang, term, place): the terms in at least ``least`` documents of a language, numbered from 0 in its order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

        def taken() -> pa.RecordBatch:
            rows = [(lang, term.decode(), n) for lang, found in counts.items() for term, n in found.items()]
            counts.clear()
            return pa.RecordBatch.from_pylist([dict(zip(("lang", "term", "n"), row)) for row in rows], pa.schema(
                [("lang", pa.string()), ("term", pa.string()), ("n", pa.int64())]))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                counts[lang].update(set(terms(text.as_py())))
                if sum(map(len, counts.values())) > KEPT_COUNTS:
                    yield taken()
        yield taken()

    kept = (docs.mapInArrow(run, "lang string, term string, n long").groupBy("lang", "term")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term"))
    ranked = stored(global_rank(kept, F.struct("lang", "term")), "ranked-terms")
    first = ranked.groupBy("lang").agg(F.min("pos").alias("first"))
    return ranked.join(F.broadcast(first), "lang").select("lang", "term", (F.col("pos") - F.col("first")).alias("place"))


def _transducers(vocabulary: DataFrame) -> DataFrame:
    """(lang, start, first, parts, bytes): a transducer for each run of terms, ``start`` being the place of its first."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        words = [term.encode() for term in rows["term"]]
        parts = Transducer.of(words).packed()
        return pd.DataFrame({"lang": rows["lang"].iloc[:1].values, "start": rows["place"].iloc[:1].values,
                             "first": [words[0]], "parts": [parts], "bytes": [sum(map(len, parts))]})

    run = F.floor(F.col("place") / TERMS_PER_TRANSDUCER)
    return vocabulary.groupBy("lang", run.alias("run")).applyInPandas(
        build, "lang string, start long, first binary, parts array<binary>, bytes long")


def _recounted(docs: DataFrame, transducers: list) -> DataFrame:
    """(lang, source, place, n): occurrences of the transducers' terms, partly summed."""
    packed = [(t["lang"], t["start"], bytes(t["first"]), [bytes(p) for p in t["parts"]]) for t in transducers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: defaultdict[str, list] = defaultdict(list)
        for lang, start, first, parts in sorted(packed, key=lambda t: t[:2]):
            by_lang[lang].append((first, start, Transducer.unpacked(parts)))
        counts: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        held = 0

        def taken() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                # With several transducers, each gets the terms from its first one to that of the next.
                words = sorted(found) if len(by_lang[lang]) > 1 else list(found)
                cuts = [bisect_left(words, first) for first, _, _ in by_lang[lang][1:]]
                for (_, start, automaton), a, b in zip(by_lang[lang], [0, *cuts], [*cuts, len(words)], strict=True):
                    place = automaton.places(words[a:b])
                    kept = place >= 0
                    n = np.fromiter(map(found.__getitem__, words[a:b]), np.int64, b - a)[kept]
                    same = lambda text: pa.array([text], pa.string()).take(pa.array(np.zeros(len(n), np.int32)))
                    yield pa.RecordBatch.from_arrays([same(lang), same(source), pa.array(place[kept] + start),
                                                      pa.array(n)], ["lang", "source", "place", "n"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*[batch.column(k).to_pylist() for k in (0, 1)], batch.column(2), strict=True):
                if lang in by_lang:
                    own = counts[lang, source]
                    held -= len(own)
                    own.update(terms(text.as_py()))
                    held += len(own)
                    if held > KEPT_COUNTS:
                        yield from taken()
                        held = 0
        yield from taken()

    return docs.mapInArrow(run, "lang string, source string, place long, n long")


def term_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(lang, source, place, n): how often each kept term occurs in each source.

    The texts pass once for every ``BYTES_PER_PASS`` of transducers, so a task's
    memory doesn't grow with the vocabulary.
    """
    built = stored(_transducers(vocabulary), "transducers")
    passes, room = [], 0
    for row in built.select("lang", "start", "bytes").orderBy("lang", "start").toLocalIterator():
        if row["bytes"] > room:
            passes.append([])
            room = BYTES_PER_PASS
        passes[-1].append((row["lang"], row["start"]))
        room -= row["bytes"]
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, place long, n long")
    for chosen in passes:
        first, last = [F.struct(F.lit(lang).alias("lang"), F.lit(start).cast("long").alias("start"))
                       for lang, start in (chosen[0], chosen[-1])]
        own = built.where(F.struct("lang", "start").between(first, last)).collect()
        counts = counts.union(_recounted(docs, own))
    return stored(counts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "term-counts")


def shares(count: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * kept)), by long division in three steps that fit 64 bits."""
    whole = total + 2 * kept
    digits, rest = np.divmod(count + 2, whole)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        digits = digits * 1000 + digit
    return digits + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(top: int):
    """Compare all sources of a language over one block of its terms.

    Rows without a place name the block's sources, with the size of each and of
    the vocabulary; the others are counts.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sources = rows[rows["place"].isna()].sort_values("source")
        found = rows[rows["place"].notna()]
        kept, block = int(sources["kept"].iloc[0]), int(rows["block"].iloc[0])
        first = block * TERMS_PER_BLOCK
        counts = np.zeros((len(sources), min(TERMS_PER_BLOCK, kept - first)), np.int64)
        counts[np.searchsorted(sources["source"].to_numpy(), found["source"].to_numpy()),
               found["place"].to_numpy().astype(np.int64) - first] = found["n"]
        total = sources["n"].to_numpy(np.int64)
        names = sources["source"].to_numpy()
        p = shares(counts, total[:, None], kept)
        whole = shares(counts.sum(0), np.int64(sources["lang_n"].iloc[0]), kept)
        out = []
        for k, name in enumerate(names):
            value = divergence(p[k], p).sum(1)
            other = np.arange(len(names)) != k
            out.append(pd.DataFrame({"source": name, "part": "pair", "item": names[other], "place": -1,
                                     "value": value[other]}))
            more = np.flatnonzero((counts[k] > 0) & (p[k] > whole))
            value = divergence(p[k, more], whole[more])
            best = np.lexsort((more, -value))[:top]
            out.append(pd.DataFrame({"source": name, "part": "term", "item": None, "place": more[best] + first,
                                     "value": value[best]}))
        joined = pd.concat([x for x in out if len(x)]) if any(map(len, out)) else out[0]
        return joined.assign(lang=rows["lang"].iloc[0])[["lang", "source", "part", "item", "place", "value"]]

    return compare


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their terms: (lang, source, part, item, value, rank).

    A language keeps the terms in at least ``least`` of its documents.  A source's
    share p of a term is its count among all kept terms there, smoothed by two per
    term.  Rows ``pair`` give the divergence (p - q)**2 / (p + q) from every other
    source of the language, summed over all kept terms; rows ``term`` the ``top``
    terms that the source uses more than its language as a whole.  ``rank`` counts
    from 1 by falling value, equal ones in the order of their text.

    Null texts, languages and sources read as empty.  Sources without a kept term
    are compared too.  The work grows with the square of a language's sources, as
    the result does; no task holds more than a block of terms for all of them.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept_terms = stored(vocabulary(docs, least), "vocabulary")
    counts = term_counts(docs, kept_terms)

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = kept_terms.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = stored(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(
        kept, "lang", "left").fillna(0, ["n", "kept"]), "sources")
    lang_sizes = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    blocks = groups.where("kept > 0").join(lang_sizes, "lang").withColumn("block", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("kept") - 1) / TERMS_PER_BLOCK)))).withColumn("place", F.lit(None).cast("long"))
    found = counts.withColumn("block", F.floor(F.col("place") / TERMS_PER_BLOCK))
    compared = stored(blocks.unionByName(found, allowMissingColumns=True).groupBy("lang", "block").applyInPandas(
        _compare(top), "lang string, source string, part string, item string, place long, value long"), "compared")

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where(
        "source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.union(compared.where("part = 'pair'").select("lang", "source", "item", "value")).groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    ranks = lambda tie: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie))
    best = compared.where("part = 'term'").withColumn("rank", ranks("place")).where(F.col("rank") <= top)
    best = best.drop("item").join(kept_terms.withColumnRenamed("term", "item"), ["lang", "place"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", ranks("item")).select(*columns).union(
        best.select(*columns))
