"""Personal data in texts, and the terms that give it away.

Four kinds of personal data are found by their form.  Which other words reveal
them is learned from the whole corpus: a term discloses an entity, such as one
e-mail address, as far as seeing the term makes the entity more likely.  In
bits that is their pointwise mutual information, and the entity holds as many
bits as it is rare.  A term that gives away most of them, seen in several
different contexts, is marked wherever it occurs, also where the entity isn't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordmill.llm.shingles import word_places
from coordmill.llm.spans import SPANS, replaced
from coordmill.llm.tables import stored, text_chunks, texts

KINDS = ("email", "ip", "card", "phone")
#: Words on each side of an entity that count as its context, the different
#: contexts a term needs, and the share of an entity's bits that it may reveal.
WINDOW, CONTEXTS, SHARE = 8, 3, 0.9
#: Bits of the filter that spares looking up words which are no candidates.
FILTER_BITS = 1 << 20

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            done = host.end()
            yield start, done


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of e-mail and IP addresses, card and phone numbers."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(n := x.lstrip("0")) < 4 and int(n or 0) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _characters(raw: np.ndarray) -> np.ndarray:
    """Code points before each byte, and in all."""
    return np.append(0, np.cumsum((raw & 0xC0) != 0x80))


def _contexts(docs: DataFrame) -> DataFrame:
    """(entity, kind, doc_id, context, term) for the words around each entity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = personal_data(text)
                if not found:
                    continue
                raw = np.frombuffer(text.encode(), np.uint8)
                _, word, first, last = word_places(raw, np.array([0, len(raw)]), _BREAKS)
                place = _characters(raw)
                first, last = place[first], place[last]
                free = np.ones(len(word), bool)
                for a, _, b in found:
                    free[np.searchsorted(last, a, "right"):np.searchsorted(first, b)] = False
                word, first = word[free & (last - first > 2)], first[free & (last - first > 2)]
                for a, kind, b in found:
                    k = int(np.searchsorted(first, a))
                    near = np.unique(word[max(0, k - WINDOW):k + WINDOW].view(np.int64))
                    value = text[a:b].lower() if kind < 2 else "".join(filter(str.isdigit, text[a:b]))
                    context = int(np.bitwise_xor.reduce(near)) if len(near) else 0
                    out += [(value, KINDS[kind], i, context, int(t)) for t in near]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)

    names = ["entity", "kind", "doc_id", "context", "term"]
    return docs.mapInArrow(run, "entity string, kind string, doc_id long, context long, term long")


def _filter_bits(terms: DataFrame) -> np.ndarray:
    """One bit per hash class that holds a term; its size doesn't depend on the terms."""
    bit = F.pmod("term", F.lit(FILTER_BITS)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(FILTER_BITS, bool)
    for row in parts:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        out[(row["part"] - 1) * len(bits):row["part"] * len(bits)] = bits
    return out


def _document_counts(docs: DataFrame, likely: np.ndarray) -> DataFrame:
    """(term, docs): how many documents hold each word that the filter lets pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, raw, at in text_chunks(batch):
                text, word, *_ = word_places(raw, at, _BREAKS)
                word = word.view(np.int64)
                pick = likely[word % FILTER_BITS]
                text, word = text[pick], word[pick]
                order = np.lexsort((text, word))
                text, word = text[order], word[order]
                new = np.ones(len(word), bool)
                new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
                found.append(word[new])
            if found:
                term, count = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(count)], ["term", "docs"])

    return docs.mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """(term, kind, revealed): hashed terms that reveal an entity beyond the threshold."""
    near = stored(_contexts(docs), "contexts")
    entities = near.groupBy("entity").agg(F.count_distinct("doc_id").alias("with_entity"))
    pairs = near.groupBy("entity", "kind", "term").agg(
        F.count_distinct("doc_id").alias("with_both"), F.count_distinct("context").alias("contexts"))
    pairs = stored(pairs.where(F.col("contexts") >= CONTEXTS), "disclosing-pairs")
    counts = _document_counts(docs, _filter_bits(pairs.select("term")))
    total = docs.count()
    bits = F.log2(F.lit(float(total)) / F.col("with_entity"))
    mutual = F.log2(F.col("with_both") * float(total) / F.col("with_entity") / F.col("docs"))
    return (pairs.join(entities, "entity").join(counts, "term").where(bits > 0)
            .withColumn("revealed", mutual / bits).where(F.col("revealed") >= SHARE)
            .groupBy("term").agg(F.max_by("kind", "revealed").alias("kind"), F.max("revealed").alias("revealed")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans, clean) of every whole text.

    ``base`` are the spans found by their form, ``spans`` also the disclosing
    terms, of kind ``term``.  ``clean`` is the text with each of ``spans``
    generalised to the name of its kind.  A null text reads as empty and has none.  Null and
    repeated ids keep their own rows; other columns are left out.
    """
    docs = texts(docs, id_col, text_col)
    terms = stored(disclosing_terms(docs), "disclosing-terms")
    likely = _filter_bits(terms)
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    place = pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = [personal_data(t) for t in batch.column(1).to_pylist()]
            words: list[list] = [[] for _ in base]
            row = 0
            for ids, raw, at in text_chunks(batch) if likely.any() else ():
                text, word, first, last = word_places(raw, at, _BREAKS)
                word = word.view(np.int64)
                for k in np.flatnonzero(likely[word % FILTER_BITS]):
                    own = raw[at[text[k]]:last[k]]
                    b = int(((own & 0xC0) != 0x80).sum())
                    a = b - int(((raw[first[k]:last[k]] & 0xC0) != 0x80).sum())
                    if not any(x < b and a < y for x, _, y in base[row + text[k]]):
                        words[row + text[k]].append({"term": int(word[k]), "start": a, "end": b})
                row += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([[{"start": a, "rank": k, "kind": KINDS[k], "end": b} for a, k, b in x] for x in base],
                          pa.list_(span)),
                 pa.array(words, pa.list_(place)), batch.column(1)], ["doc_id", "base", "words", "text"])

    found = stored(docs.mapInArrow(run, f"doc_id long, base {SPANS}, "
                                        "words array<struct<term:long,start:int,end:int>>, text string")
                   .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    marked = (found.where(F.size("words") > 0).select("row", F.inline("words")).join(terms.select("term"), "term")
              .groupBy("row").agg(F.collect_set(F.struct(
                  "start", F.lit(len(KINDS)).alias("rank"), F.lit("term").alias("kind"), "end")).alias("more")))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPANS))))
    return found.join(marked, "row", "left").withColumn("spans", spans).select(
        "doc_id", "base", "spans", replaced(F.col("text"), F.col("spans")).alias("clean"))
