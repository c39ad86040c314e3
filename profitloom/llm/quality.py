"""Quality grades by ordinal regression on hashed text.

Graded ratings 0 < 1 < ... < K are fitted with one set of weights and K ordered
thresholds: P(grade >= k) = sigmoid(weights . text - threshold_k). The text
enters as the square roots of the shares of its hashed three-byte strings, and
of the words that repeat the word before them. So every part of a text counts
and its length doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .frames import steps, text_bytes, word_hashes

HASHED = 2048
#: The hashed strings, and the words that repeat the word before.
FEATURES = HASHED + 1
#: At most so many rated documents are fitted, chosen by a hash of their ids.
MOST_RATED = 6000
#: A document is kept if its probability of a grade above 0 is at least this.
KEEP_FROM = 0.5


def features(column: pa.Array) -> np.ndarray:
    """One row a text: square roots of the shares of its hashed three-byte strings."""
    data, at = text_bytes(column)
    out = np.zeros((len(at) - 1, FEATURES), np.float32)
    for i, j in steps(at):
        part = data[at[i] : at[j]].astype(np.uint32)
        if len(part) < 3:
            continue
        key = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        key = ((key ^ (key >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(21)
        row = np.repeat(np.arange(j - i), np.diff(at[i : j + 1]))
        inside = row[:-2] == row[2:]
        n = np.bincount(row[:-2][inside] * HASHED + key[inside], minlength=(j - i) * HASHED).reshape(j - i, HASHED)
        out[i:j, :HASHED] = np.sqrt(n / np.maximum(n.sum(1, keepdims=True), 1))
        words, first = word_hashes(data[at[i] : at[j]], at[i : j + 1] - at[i])
        again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
        last = np.maximum(first[1:] - 1, first[:-1])
        out[i:j, HASHED] = np.sqrt((again[last] - again[first[:-1]]) / np.maximum(np.diff(first), 1))
    return out


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one row a text."""
        return 1 / (1 + np.exp(self.thresholds - (x @ self.weights)[:, None]))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, top: int, rounds: int = 400, ridge: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam; thresholds stay ordered as sums of positive gaps."""
    p = np.zeros(x.shape[1] + top)
    p[-top:] = -1.0 if top > 1 else 0.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    model = lambda p: OrdinalModel(p[:-top].astype(np.float32), np.cumsum(np.concatenate([p[-top : len(p) - top + 1], np.exp(p[len(p) - top + 1 :])])))
    for t in range(1, rounds + 1):
        now = model(p)
        tail = np.hstack([np.ones((len(x), 1)), now.tails(x), np.zeros((len(x), 1))])
        rows = np.arange(len(x))
        low, high = tail[rows, grade], tail[rows, grade + 1]
        gap = np.maximum(low - high, 1e-9)
        slope = tail * (1 - tail)
        at_low, at_high = slope[rows, grade] / gap, slope[rows, grade + 1] / gap
        to_threshold = np.zeros((len(x), top + 2))
        to_threshold[rows, grade] += at_low
        to_threshold[rows, grade + 1] -= at_high
        to_threshold = to_threshold[:, 1:-1].mean(0)
        later = np.cumsum(to_threshold[::-1])[::-1]
        g = np.concatenate([-((at_low - at_high).astype(np.float32) @ x) / len(x) + ridge * p[:-top], later[:1], later[1:] * np.exp(p[len(p) - top + 1 :])])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= 0.2 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return model(p)


def grade_quality(docs: DataFrame, ratings: DataFrame, top: int, into: str = "quality") -> DataFrame:
    """All columns of ``docs`` and a struct named by ``into``: expected_grade, tails (P(grade >= 1), ...), keep.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``top``; rows with a NULL
    are left out, of repeated ids the lowest grade counts. Texts under three
    bytes (or NULL) have no features and get what the thresholds alone say.
    Without any rating every text has probability one half for each grade step.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_RATED)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("grade"), pa.array([x.tobytes() for x in features(b.column("text"))], pa.binary())], ["grade", "x"])

    # At most MOST_RATED short rows, so the broadcast has a bound and no text is shuffled.
    sample = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select(F.col("grade").cast("int").alias("grade"), "text")
    fitted = sample.mapInArrow(vectors, "grade int, x binary").toArrow()
    if fitted.num_rows:
        x = np.frombuffer(b"".join(fitted["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
        model = fit_ordinal(x, fitted["grade"].to_numpy(), top)
    else:
        model = OrdinalModel(np.zeros(FEATURES, np.float32), np.zeros(top))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                b = whole.slice(i, 500)
                tails = model.tails(features(b.column("text")))
                quality = pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(list(tails), pa.list_(pa.float64())), pa.array(tails[:, 0] >= KEEP_FROM)], ["expected_grade", "tails", "keep"])
                yield pa.RecordBatch.from_arrays([*b.columns, quality], [*b.schema.names, into])

    schema = StructType(list(docs.schema.fields)).add(into, StructType.fromDDL("expected_grade double, tails array<double>, keep boolean"))
    return docs.mapInArrow(graded, schema)
