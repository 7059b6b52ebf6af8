"""Document quality learned from preferences between pairs of documents.

Bradley-Terry: the chance that one document is better than another is the
logistic function of the difference of their scores, and a score is a weighted
sum of features of the whole text.  The weights come from pairs of a good and a
bad document; the cut is the score quantile that parts the labels as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordmill.llm.shingles import words
from coordmill.llm.tables import text_chunks, texts

#: Labelled documents and preference pairs used to fit the weights, at most.
TRAINING_DOCUMENTS = 12_000
TRAINING_PAIRS = 20_000


def features(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row per text: how its bytes, words and word repeats are distributed."""
    n = len(at) - 1
    size = np.diff(at)
    owner = np.repeat(np.arange(n), size)
    share = np.bincount(owner * 256 + raw, minlength=n * 256).reshape(n, 256) / np.maximum(size, 1)[:, None]
    text, word = words(raw, at)
    count = np.bincount(text, minlength=n)
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
    distinct = np.bincount(text[new], minlength=n)
    runs = np.flatnonzero(np.append(new, True))
    top = np.zeros(n)
    np.maximum.at(top, text[new], np.diff(runs))
    few = np.maximum(count, 1)
    kinds = [share[:, a:b].sum(1) for a, b in ((65, 91), (97, 123), (48, 58), (128, 256))]
    marks = 1 - sum(kinds) - share[:, 32] - share[:, 10]
    extra = [*kinds, marks, distinct / few, np.log1p(distinct) / np.log1p(few + 1), top / few,
             np.log1p(count) / 10, np.log1p(size / few) / 3, count == 0]
    return np.column_stack([np.sqrt(share), *extra]).astype(np.float32)


@dataclass
class QualityModel:
    """Feature weights and the score at which a document counts as good."""

    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1, at the cut 0.5."""
        return 1 / (1 + np.exp(np.clip(self.cut - x @ self.weights, -500, 500)))


def fit(x: np.ndarray, good: np.ndarray, pairs: int = TRAINING_PAIRS, ridge: float = 1e-3,
        seed: int = 7) -> QualityModel:
    """Fit weights by Newton steps on the logistic loss of feature differences.

    With labels of one kind only there is nothing to compare: every document
    then scores on that side of the cut.
    """
    better, worse = x[good].astype(np.float64), x[~good].astype(np.float64)
    if not len(better) or not len(worse):
        return QualityModel(np.zeros(x.shape[1]), -1.0 if len(better) or not len(worse) else 1.0)
    pick = np.random.default_rng(seed)
    difference = (better[pick.integers(0, len(better), pairs)]
                  - worse[pick.integers(0, len(worse), pairs)])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(np.clip(-difference @ weights, -500, 500)))
        slope = difference.T @ (chance - 1) / pairs + ridge * weights
        curve = (difference.T * (chance * (1 - chance))) @ difference / pairs
        step = np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(weights, float(np.quantile(x @ weights, 1 - good.mean())))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on (doc_id, quality) ``labels``; null labels are skipped.

    At most ``most`` labelled documents are used, those whose hashed ids come
    first, so the sample is random but the same in every run.
    """
    known = (labels.where("quality is not null and doc_id is not null")
             .select("doc_id", (F.col("quality") >= 1).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids, raw, at in text_chunks(batch):
                packed = [row.tobytes() for row in features(raw, at)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(first, len(ids)), pa.array(packed, pa.binary())],
                    ["good", "x"])
                first += len(ids)

    rows = (texts(docs).join(F.broadcast(known), "doc_id").select("doc_id", "text", "good")
            .mapInArrow(run, "good boolean, x binary").toPandas())
    if rows.empty:
        return QualityModel(np.zeros(features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]), -1.0)
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1)
    return fit(x, rows["good"].to_numpy(bool))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text; a null text scores as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, raw, at in text_chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(model.score(features(raw, at)).astype(np.float64))],
                    ["doc_id", "score"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores 0.5 or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col)).fill_null("")
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(text))), text], ["k", "text"])
            good = [model.score(features(raw, at)) >= 0.5 for _, raw, at in text_chunks(rows)]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(run, docs.schema)
