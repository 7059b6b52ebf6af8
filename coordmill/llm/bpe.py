"""Byte-level BPE encoding and decoding with a given vocabulary file.

The file is that of the ``tokenizers`` library (byte-level BPE, added tokens).
A word's merges come from a segment tree over the ranks of its adjacent pairs:
the root names the leftmost pair of lowest rank, and a merge updates the leaves
of the pair and its neighbours, so a word of n bytes takes O(n log n) steps
however long it is.  Words of similar length are merged side by side.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from coordmill.llm.tables import text_chunks, texts

#: How byte-level BPE cuts a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
                      r" ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|"
                      r"\p{White_Space}+")
#: Pieces of text that each worker keeps the ids of, about 50 MB.
KEPT_PIECES = 200_000
#: Bytes of text that a worker encodes together.
TEXT_BYTES = 4 << 20
_NONE = 1 << 62
_ID_SPAN = 1 << 31


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Ids, merge ranks and added tokens of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.bytes_of = [b""] * (max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = bytes(letters[c] for c in token) if set(token) <= letters.keys() \
                else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.first = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges])
        pairs = np.array([ids[a] * _ID_SPAN + ids[b] for a, b in merges])
        self.pair_rank = np.argsort(pairs)
        self.pairs = pairs[self.pair_rank]
        self.around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of many words, those of similar length merged side by side."""
        out = [b""] * len(words)
        groups: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            groups.setdefault(max(1, (len(word) - 1).bit_length()), []).append(k)
        for bits, members in groups.items():
            step = max(1, (1 << 18) >> bits)
            for first in range(0, len(members), step):
                part = members[first:first + step]
                for k, ids in zip(part, self._merge_alike([words[k] for k in part], 1 << bits),
                                  strict=True):
                    out[k] = ids
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, _NONE where the pair doesn't merge."""
        pair = left * _ID_SPAN + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], _NONE)

    def _merge_alike(self, words: list[bytes], size: int) -> list[bytes]:
        """Merge words of at most ``size`` bytes, one segment tree per row.

        Leaf i holds rank * size + i of the pair that starts at byte i, so the
        root is the leftmost pair of lowest rank.
        """
        count = len(words)
        length = np.fromiter(map(len, words), np.int64, count)
        ids = np.full((count, size + 1), -1, np.int64)
        ids[:, :size][np.arange(size) < length[:, None]] = self.first[
            np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, size + 2), (count, 1))
        after[:, size] = size
        before = np.tile(np.arange(-1, size), (count, 1))
        tree = np.full((count, 2 * size), _NONE, np.int64)
        rank = self._ranks(ids[:, :-1], ids[:, 1:])
        place = np.arange(size)
        tree[:, size:] = np.where(rank < _NONE, rank * size + place, _NONE)
        level = size
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                                  tree[:, 2 * level + 1:4 * level:2])
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            rank, i = np.divmod(tree[row, 1], size)
            j = after[row, i]
            k = after[row, j]
            ids[row, i], ids[row, j] = self.merged[rank], -1
            after[row, i] = k
            before[row, k] = i
            h = before[row, i]
            starts = h >= 0
            self._set(tree, size, row, j, np.full(len(row), _NONE))
            self._set(tree, size, row, i, self._ranks(ids[row, i], ids[row, k]))
            self._set(tree, size, row[starts], h[starts],
                      self._ranks(ids[row, h], ids[row, i])[starts])
            row = row[tree[row, 1] < _NONE]
        kept = ids[:, :size] >= 0
        flat = ids[:, :size][kept].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _set(tree: np.ndarray, size: int, row: np.ndarray, leaf: np.ndarray,
             rank: np.ndarray) -> None:
        """Give one leaf of each row a new rank and mend the path to its root."""
        at = leaf + size
        tree[row, at] = np.where(rank < _NONE, rank * size + leaf, _NONE)
        while len(at) and at[0] > 1:
            at = at >> 1
            tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])

    def encode(self, strings: list[str]) -> list[bytes]:
        """Packed ids of each string, cut at added tokens and then into words."""
        known: dict[str, int] = {}
        cut = []
        for text in strings:
            if text[1:].isalpha() and text[0] == " ":
                cut.append(known.setdefault(text, len(known)))
                continue
            tokens: list[int | bytes] = []
            for k, part in enumerate(self.around.split(text) if self.around else [text]):
                tokens += [np.int32(self.special[part]).tobytes()] if k % 2 else [
                    known.setdefault(word, len(known)) for word in WORDS.findall(part)]
            cut.append(tokens)
        merged = self.merge([word.encode() for word in known])
        return [merged[x] if isinstance(x, int) else
                b"".join([t if isinstance(t, bytes) else merged[t] for t in x]) for x in cut]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _letter_kinds() -> np.ndarray:
    """Kind of each byte: 0 other visible ASCII, 1 ASCII letter, 2 part of another character, 3 blank, 4 other white space."""
    kinds = np.zeros(256, np.uint8)
    kinds[[b for b in range(128) if chr(b).isalpha()]] = 1
    kinds[128:], kinds[32], kinds[9:14] = 2, 3, 4
    return kinds


_KINDS = _letter_kinds()
#: Last bytes of white space beyond ASCII, two or three of them as one number.
_WIDE_BLANKS = [np.array([int.from_bytes(c.encode()) for c in blanks], np.int64) for blanks in (
    "\x85\xa0", "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")]


class Pieces:
    """Encodes texts, each frequent piece only once.

    Texts are cut where a word ends whatever surrounds it: before white space that
    follows a visible character, between a letter and a mark or digit, after a
    lone line end, and around the ``added`` tokens.  So no cut changes a token.
    ``encode`` gives the packed ids of many strings; those of up to 64 characters
    are kept until there are ``most`` or a few more.  Frequent ones come early, so
    the full table needs no renewal.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int, added: Iterable[str]):
        self.encode, self.most = encode, most
        self.added = re.compile(b"|".join(re.escape(x.encode()) for x in added) or b"(?!)")
        self.kept: dict[str, bytes] = {}

    def _starts(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts start in their bytes ``raw``."""
        kind = _KINDS[raw]
        white = kind > 2
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = white[1:] & ~white[:-1]
        # White space beyond ASCII isn't visible either.
        unsure = np.flatnonzero(cut[1:-1] & (kind[:-1] == 2)) + 1
        last = raw[np.maximum(unsure[:, None] - [3, 2, 1], 0)] @ np.array([1 << 16, 1 << 8, 1])
        cut[unsure[np.isin(last & 0xFFFF, _WIDE_BLANKS[0]) | np.isin(last, _WIDE_BLANKS[1])]] = False
        cut[1:-1] |= (kind[:-1] == 1) & (kind[1:] == 0)
        cut[at] = True
        cut[1:-1] |= cut[:-2] & (kind[:-1] == 4) & (kind[1:] < 2)
        for token in self.added.finditer(raw):
            first, end = token.span()
            if np.searchsorted(at, first, "right") == np.searchsorted(at, end, "left"):
                cut[first:end + 1] = False
                cut[[first, end]] = True
        return np.flatnonzero(cut[:-1])

    def ids(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, given as UTF-8 bytes and each text's start in them (one more than texts).

        Returns all ids and each text's start in them.
        """
        if len(raw) == 0:
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        starts = self._starts(raw, at)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int32)),
                                             pa.py_buffer(raw)).dictionary_encode()
        packed = self._packed(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, packed)]) // 4
        each = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(packed), np.int32))
        before = np.concatenate([[0], np.cumsum(np.diff(ends)[pieces.indices.to_numpy()])])
        return each.take(pieces.indices).flatten().to_numpy(), before[np.searchsorted(starts, at)]

    def _packed(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of different pieces."""
        out = list(map(self.kept.get, pieces))
        new = [k for k, ids in enumerate(out) if ids is None]
        fresh = [pieces[k] for k in new]
        for k, ids in zip(new, self.encode(fresh), strict=True):
            out[k] = ids
        if len(self.kept) < self.most:
            self.kept.update((pieces[k], out[k]) for k in new if len(pieces[k]) <= 64)
        return out


def id_lists(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    """Ids and each text's start in them as an Arrow column of integer lists."""
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(vocabulary(path).encode, KEPT_PIECES, vocabulary(path).special)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    """The bytes of each token, all that decoding needs."""
    return vocabulary(path).bytes_of


def _texts_of(ids: pa.Array, vocab_file: str) -> pa.Array:
    """The text of each list of ids.  Bytes that aren't valid UTF-8 read as U+FFFD; null gives an empty text."""
    token = _token_bytes(vocab_file).__getitem__
    return pa.array([b"".join(map(token, x.values.to_numpy().tolist())).decode("utf-8", "replace")
                     if x.values is not None else "" for x in ids], pa.string())


def encode(docs: DataFrame, vocab_file: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), with ``decoded`` also the text that they decode to.

    A null or empty text gives an empty list; other columns are left out.
    ``vocab_file`` must be readable under that path on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocab_file)
        for batch in batches:
            for doc_ids, raw, at in text_chunks(batch, TEXT_BYTES):
                ids = id_lists(*pieces.ids(raw, at))
                columns = {"doc_id": doc_ids, "ids": ids}
                if decoded:
                    columns["decoded"] = _texts_of(ids, vocab_file)
                yield pa.RecordBatch.from_pydict(columns)

    return texts(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, ids array<int>" + (", decoded string" if decoded else ""))


def decode(encoded: DataFrame, vocab_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to (doc_id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _texts_of(batch.column(1), vocab_file)],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
