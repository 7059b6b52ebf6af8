"""Documents whose word shingles overlap by a given Jaccard similarity.

The document by shingle incidence matrix is kept in blocks: one block holds the
entries of some documents for a share of all shingles.  Adding up a share's
blocks shows which shingles occur in more than one distinct set.  Only those
can add to an overlap, and a set that has too few of them for its size can't
reach the similarity with any other.

For the rest, two sets that reach it must share one of their rarest common
shingles, and what is left of both from there on bounds their overlap.  The
sets under a shared shingle are first compared with the most central of them.
Links found join most copies of a text into one component; then the remaining
pairs across components whose bound allows the similarity are compared.  So a
group of many copies costs about one comparison each, and no link that would
join two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordmill.llm.graph import components
from coordmill.llm.shingles import mix, shingle_sets
from coordmill.llm.tables import partitions, stored, text_chunks, texts

#: Entries that a task gathers before it hands on its blocks.
BLOCK_ENTRIES = 2_000_000
#: Entries of an average share at most, as one task holds a whole share in memory.
SHARE_ENTRIES = 4_000_000


def _set_keys(owner: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and a 64-bit key of each set; equal sets have equal keys."""
    sizes = np.bincount(owner, minlength=n)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=total[1:])
    ends = np.cumsum(sizes)
    return sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def shingle_counts(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_key) of every document; without words 0 and null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, raw, at in text_chunks(batch):
                sizes, keys = _set_keys(*shingle_sets(raw, at, width), len(ids))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(keys, mask=sizes == 0)],
                    ["doc_id", "n_shingles", "set_key"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def share_count(counts: DataFrame) -> int:
    """Shares that the shingles are dealt to: one per partition, or more if those grew too large."""
    entries = counts.agg(F.sum("n_shingles")).first()[0] or 0
    return max(partitions(counts.sparkSession), -(-entries // SHARE_ENTRIES))


def _blocks(docs: DataFrame, width: int, shares: int) -> DataFrame:
    """Blocks of the incidence matrix, each distinct set once per task.

    A row holds one share's entries: the keys and full sizes of its sets, how
    many entries each has here, and their shingles, set by set.
    """
    def packed(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        key, size, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        share = (hashes % np.uint64(shares)).astype(np.int64)
        order = np.argsort(share.astype(np.uint16) if shares < 1 << 16 else share, kind="stable")
        key, size, hashes, share = key[order], size[order], hashes[order], share[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (share[1:] != share[:-1])
        runs = np.flatnonzero(new)
        lengths = np.diff(np.append(runs, len(key))).astype(np.uint32)
        rows = np.flatnonzero(np.append(True, share[runs][1:] != share[runs][:-1]))
        for a, b in zip(rows, np.append(rows[1:], len(runs)), strict=True):
            first, last = runs[a], runs[b] if b < len(runs) else len(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array([share[first]]), pa.array([key[runs[a:b]].tobytes()]),
                 pa.array([size[runs[a:b]].astype(np.uint32).tobytes()]),
                 pa.array([lengths[a:b].tobytes()]), pa.array([hashes[first:last].tobytes()])],
                ["share", "keys", "sizes", "lengths", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        found, held = [], 0
        for batch in batches:
            for ids, raw, at in text_chunks(batch):
                owner, hashes = shingle_sets(raw, at, width)
                sizes, keys = _set_keys(owner, hashes, len(ids))
                new = np.array([n > 0 and k not in seen and not seen.add(k)
                                for n, k in zip(sizes.tolist(), keys.tolist(), strict=True)], bool)
                entry = new[owner]
                if entry.any():
                    found.append((keys[owner[entry]], sizes[owner[entry]], hashes[entry]))
                    held += int(entry.sum())
                if held > BLOCK_ENTRIES:
                    yield from packed(found)
                    found, held = [], 0
        if found:
            yield from packed(found)

    return docs.mapInArrow(run, "share long, keys binary, sizes binary, lengths binary, "
                                "shingles binary")


def _common_entries(block: pd.DataFrame) -> pd.DataFrame:
    """Entries of one share whose shingle lies in two or more distinct sets.

    A shingle's number leads with the size class of its count of sets, so that
    rare ones sort first, and ends with 58 bits of its hash.
    """
    join = lambda column, kind: np.frombuffer(b"".join(block[column]), kind)
    lengths = join("lengths", np.uint32)
    key, size = (np.repeat(x, lengths) for x in (join("keys", np.int64), join("sizes", np.uint32)))
    shingle = join("shingles", np.int64)
    order = np.argsort(shingle ^ mix(key.view(np.uint64)).view(np.int64))
    key, size, shingle = key[order], size[order], shingle[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (shingle[1:] != shingle[:-1])
    key, size, shingle = key[new], size[new], shingle[new]
    order = np.argsort(shingle)
    key, size, shingle = key[order], size[order], shingle[order]
    runs = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    sets = np.repeat(np.diff(np.append(runs, len(key))), np.diff(np.append(runs, len(key))))
    more = sets > 1
    number = np.frexp(sets[more])[1].astype(np.int64) << 58 | (
        shingle[more].view(np.uint64) >> np.uint64(6)).view(np.int64)
    return pd.DataFrame({"set_key": key[more], "n": size[more].astype(np.int64), "shingle": number})


def _links(pairs: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets overlap enough, counted exactly."""
    side = lambda name: vectors.select(F.col("set_key").alias(name), F.col("n").alias(f"n_{name}"),
                                       F.col("common").alias(f"common_{name}"))
    overlap = F.size(F.array_intersect("common_a", "common_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 + percent) * overlap >= percent * (F.col("n_a") + F.col("n_b")))
            .select("a", "b"))


def set_links(docs: DataFrame, shares: int, width: int = 5, percent: int = 75) -> DataFrame:
    """Links (a, b) between distinct shingle sets that together join every component."""
    entries = _blocks(docs, width, shares).groupBy("share").applyInPandas(
        _common_entries, "set_key long, n long, shingle long")
    needed = F.ceil(F.col("n") * percent / 100)
    vectors = stored(
        entries.groupBy("set_key", "n")
        .agg(F.sort_array(F.collect_list("shingle")).alias("common"))
        .where(F.size("common") >= needed), "shingle-sets")

    rare = F.slice("common", F.lit(1), (F.size("common") - needed + 1).cast("int"))
    under = stored(
        vectors.select("set_key", "n", F.size("common").alias("m"), F.posexplode(rare))
        .select("set_key", "n", F.col("col").alias("shingle"), (F.col("m") - F.col("pos")).alias("left"),
                (F.col("m") / F.col("n")).alias("shared")), "rare-shingles")
    enough = lambda n, left: (100 + percent) * left >= percent * n

    central = under.groupBy("shingle").agg(
        F.max(F.struct("shared", "n", "set_key", "left")).alias("hub"), F.min("n").alias("least"),
        F.count("*").alias("sets")).where("sets > 1")
    pairs = (under.join(central, "shingle").where("set_key != hub.set_key")
             .where(enough(F.col("n") + F.col("hub.n"), F.least("left", "hub.left")))
             .select(F.greatest("set_key", "hub.set_key").alias("a"),
                     F.least("set_key", "hub.set_key").alias("b")).distinct())
    links = stored(_links(pairs, vectors, percent), "central-links")

    label = components(links)
    part = F.coalesce("component", "set_key").alias("part")
    under = (under.join(label, under["set_key"] == label["node"], "left")
             .select("shingle", "set_key", "n", "left", part))
    hubs = (central.select("shingle", "least", F.col("hub.set_key").alias("node"))
            .join(label, "node", "left")
            .select("shingle", "least", F.coalesce("component", "node").alias("home")))
    apart = (under.join(hubs, "shingle").where("part != home")
             .where(enough(F.col("n") + F.col("least"), F.col("left")))
             .select("shingle", F.col("set_key").alias("x"), F.col("n").alias("n_x"),
                     F.col("left").alias("left_x"), F.col("part").alias("part_x")))
    rest = (apart.join(under, "shingle").where("part != part_x")
            .where(enough(F.col("n") + F.col("n_x"), F.least("left", "left_x")))
            .select(F.greatest("set_key", "x").alias("a"), F.least("set_key", "x").alias("b"))
            .distinct())
    return links.union(_links(rest, vectors, percent))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by ``percent`` or more Jaccard similarity of their shingles.

    Returns (doc_id, n_shingles, component_id): the size of the document's set
    and the smallest id that links reach, itself included.  A null text reads
    as empty; a document without words has no links.  Repeated ids give
    repeated rows, a null id is never the smallest, other columns are left out,
    and an empty table gives an empty result.
    """
    docs = texts(docs, id_col, text_col)
    counts = stored(shingle_counts(docs, width), "shingle-counts")
    label = components(set_links(docs, share_count(counts), width, percent))
    sets = counts.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    sets = sets.join(label, sets["set_key"] == label["node"], "left").select(
        "set_key", "first", F.coalesce("component", "set_key").alias("component"))
    smallest = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    sets = sets.join(smallest, "component").select("set_key", "component_id")
    return counts.join(sets, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
