"""Main text of web pages, by a conditional random field over their text blocks.

A page's leaf blocks, the runs of text between block-level tags, form a chain.
Features of each block come from its ancestors' tags, classes and roles and from
the shape of its text.  The model is trained on labelled pages, and Viterbi
decoding picks the most likely labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordmill.llm.html_examples import labelled_pages

#: Elements inside a run of text, which don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no readable text.
UNREAD = frozenset("head iframe math noembed noframes noscript object script select style svg template textarea "
                   "title xmp".split())
#: Elements that a new one of the same group ends when their end tag is missing.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("td", "th", "tr"), "option": ("option",)}

#: Elements that say nothing about the part of the page that they stand in.
PLAIN = INLINE | frozenset("blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 html li ol "
                           "p pre section summary table tbody td tfoot th thead tr ul".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _marks(name: str, attributes: str) -> tuple[str, ...]:
    """Features that an element gives to all blocks inside it."""
    found = {name}
    if "=" in attributes or "hidden" in attributes:
        for key, value in _NAMES.findall(attributes):
            if "hidden" in key.lower():
                found.add("" if value.strip("\"'").lower() == "false" else ".hidden")
            else:
                found.update("." + x.lower().removesuffix("s") for x in _NAME.findall(value))
    return tuple(found - {""})


def blocks(page: str) -> Iterator[tuple[set[str], str, float, int]]:
    """The page's leaf blocks: marks of their ancestors, text, share of link text, place of the end.

    The marks of the nearest ancestor that tells something count once more as near.
    Character references are decoded and white space runs are one blank.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0
    skip = ""

    def block(end: int) -> Iterator[tuple[set[str], str, float, int]]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            marks = set().union(*(m for _, m in stack))
            nearest = next((m for _, m in reversed(stack) if not PLAIN.issuperset(m)), ())
            marks.update(f"near {x}" for x in nearest if x not in PLAIN)
            yield marks, text, min(1.0, linked / len(text)), end
        parts.clear()
        linked = 0

    for tag in _MARKUP.finditer(page):
        closing, name = tag[1], (tag[2] or "").lower()
        if not skip:
            text = page[at:tag.start()]
            if text:
                text = html.unescape(text) if "&" in text else text
                parts.append(text)
                if any(n == "a" for n, _ in stack[-3:]):
                    linked += len(text)
        at = tag.end()
        if skip:
            if closing and name == skip or skip == "head" and name == "body":
                skip = ""
            if closing or name != "body":
                continue
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            yield from block(at)
        if closing:
            names = [n for n, _ in stack]
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name):]
        elif name in UNREAD:
            skip = "" if tag[3].endswith("/>") and name in ("svg", "math") else name
        elif name not in VOID:
            if name not in INLINE:
                ends = ENDED_BY.get(name, ("p",))
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in ends:
                        del stack[k:]
                        break
                    if stack[k][0] not in INLINE:
                        break
            stack.append((name, _marks(name, tag[3]) if len(tag[3]) > 1 else (name,)))
    if not skip:
        parts.append(html.unescape(page[at:]))
    yield from block(len(page))


def block_features(marks: set[str], text: str, linked: float) -> list[str]:
    n = len(text)
    return [*marks, f"length {min(n.bit_length(), 9)}", f"links {int(4 * linked)}",
            "stops" if text[-1] in ".!?…\"”»" else "open", "copyright" if "©" in text else "",
            "in article header" if "header" in marks and ("article" in marks or "main" in marks) else ""]


@dataclass
class PageModel:
    """What each feature adds for article text, and what each step between labels adds."""

    weights: dict[str, float]
    steps: np.ndarray

    def decode(self, scores: list[float]) -> list[bool]:
        """Viterbi: the best labelling, given each block's score for article text."""
        if not scores:
            return []
        (oo, oa), (ao, aa) = self.steps.tolist()
        other, article, back = 0.0, scores[0], []
        for s in scores[1:]:
            from_other = other + oo >= article + ao, other + oa > article + aa
            other, article = max(other + oo, article + ao), s + max(other + oa, article + aa)
            back.append(from_other)
        out = [article > other]
        for from_other in reversed(back):
            out.append(not from_other[out[-1]])
        return out[::-1]

    def main_text(self, page: str) -> str:
        """Article blocks in page order, joined by one blank."""
        found = list(blocks(page))
        get = self.weights.get
        scores = [sum(get(f, 0.0) for f in block_features(*b[:3])) + get("", 0.0) for b in found]
        return " ".join(b[1] for b, keep in zip(found, self.decode(scores), strict=True) if keep)


def fit(pages: list[list[tuple[str, bool]]], rounds: int = 300, ridge: float = 0.002) -> PageModel:
    """Maximise the likelihood of the labels by gradient steps, all pages at once.

    ``pages`` hold fragments of HTML with whether they are article text.
    """
    names: dict[str, int] = {"": 0}
    rows = []
    for page in pages:
        ends = np.cumsum([len(x) for x, _ in page])
        rows.append([([names.setdefault(f, len(names)) for f in block_features(*b[:3])],
                      page[int(np.searchsorted(ends, b[3]))][1]) for b in blocks("".join(x for x, _ in page))])
    longest = max(map(len, rows))
    x = np.zeros((longest, len(rows), len(names)), np.float32)
    y, there = np.zeros((2, longest, len(rows)))
    for j, row in enumerate(rows):
        for t, (found, label) in enumerate(row):
            x[t, j, found] = 1
            x[t, j, 0] = 1
            y[t, j], there[t, j] = label, 1
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    fast = [np.zeros_like(weights), np.zeros_like(steps)]
    size = [np.zeros_like(weights), np.zeros_like(steps)]
    pair = there[1:] * there[:-1]
    seen = np.array([[((y[:-1] == a) & (y[1:] == b) & (pair > 0)).sum() for b in (0, 1)] for a in (0, 1)])
    for k in range(1, rounds + 1):
        score = np.stack([np.zeros_like(y), x @ weights * there], -1)
        ahead = np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, longest):
            step = np.logaddexp(ahead[t - 1][:, :1] + steps[0], ahead[t - 1][:, 1:] + steps[1]) + score[t]
            ahead[t] = np.where(there[t][:, None] > 0, step, ahead[t - 1])
        behind = np.zeros_like(score)
        for t in range(longest - 2, -1, -1):
            after = score[t + 1] + behind[t + 1]
            step = np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:])
            behind[t] = np.where(there[t + 1][:, None] > 0, step, 0)
        total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * there
        both = np.exp(ahead[:-1, :, :, None] + steps + (score + behind)[1:, :, None, :]
                      - total[None, :, None, None]) * pair[..., None, None]
        slopes = [np.tensordot(y * there - chance, x, 2) / len(rows) - ridge * weights,
                  (seen - both.sum((0, 1))) / len(rows) - ridge * steps]
        for value, slope, f, s in zip((weights, steps), slopes, fast, size, strict=True):
            f += 0.1 * (slope - f)
            s += 0.01 * (slope**2 - s)
            value += 0.1 * (f / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-8)
    return PageModel({f: float(weights[k]) for f, k in names.items()}, steps)


@lru_cache(maxsize=1)
def page_model() -> PageModel:
    """The model trained on the labelled pages of :mod:`html_examples`."""
    return fit(labelled_pages())


def main_texts(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page (page_id, url, html).

    The whole page is read.  A null or empty page, and one without an article,
    gives an empty text.  Repeated rows stay repeated, other columns are left out.
    """
    model = model or page_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [model.main_text(page) if page else "" for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.string()),
                 pa.array(list(map(len, out)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
