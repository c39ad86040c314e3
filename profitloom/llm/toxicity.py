"""Toxicity by the nearest labelled examples.

Texts are compared by the exact TF-IDF cosine over telling terms: beginnings of
words that are far more frequent in toxic examples than in others. Inverse
document frequencies come from all documents. The labelled examples lie in an
inverted index whose blocks know each term's largest weight; blocks are searched
in the order of the best score they can hold, until no block can reach the neighbours found.
The neighbours, with all examples as near as the last, vote by similarity, and a
logistic curve fitted to the examples' own votes, each without itself, makes the
vote a probability. Texts without telling terms are known by examples of the
same text only.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many labelled documents serve as examples, chosen by a hash of their ids.
MOST_EXAMPLES = 20_000
LENGTHS = range(3, 9)
LEAST_DOCS, LEAST_Z, LEAST_SHARE = 5, 5.0, 0.5
NEIGHBOURS = 15
BLOCK = 64

WORD = re.compile(r"[^\W\d_]{3,}")
EVIDENCE = "array<struct<doc_id:bigint,similarity:double,toxic:int>>"


def beginnings(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {w[:n] for w in words for n in LENGTHS if n <= len(w)}


def digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


class TermFinder:
    """Counts the terms of a text in one pass over it."""

    def __init__(self, terms: list[str]):
        import ahocorasick

        self.size, self.found = len(terms), ahocorasick.Automaton()
        for i, t in enumerate(terms):
            self.found.add_word(t, (i, len(t)))
        if terms:
            self.found.make_automaton()

    def __call__(self, text: str) -> Counter:
        text = text.lower()
        if not self.size:
            return Counter()
        return Counter(i for end, (i, n) in self.found.iter(text) if end < n or not text[end - n].isalpha())


class ExampleIndex:
    """Inverted lists of the examples' weights, with each term's largest weight per block of examples."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, counts: list[Counter], idf: np.ndarray, texts: list[bytes] | None = None):
        vectors = [self.weights(c, idf) for c in counts]
        order = sorted((i for i, v in enumerate(vectors) if v), key=lambda i: (max(vectors[i], key=lambda t: (vectors[i][t], t)), ids[i]))
        without = np.setdiff1d(np.arange(len(ids)), order)
        #: The share of toxic ones among examples without any term: the score of texts without any.
        self.base = float(toxic[without].sum() / (len(without) + 1))
        same: dict[bytes, list[tuple[int, int]]] = {}
        for i in without.tolist() if texts else []:
            same.setdefault(texts[i], []).append((int(ids[i]), int(toxic[i])))
        self.idf, self.ids, self.toxic = idf, ids[order], toxic[order]
        vectors = [vectors[i] for i in order]
        self.blocks = -(-len(order) // BLOCK)
        lists: dict[int, list[tuple[int, float]]] = {}
        for place, vector in enumerate(vectors):
            for t, w in vector.items():
                lists.setdefault(t, []).append((place, w))
        self.lists = {}
        for t, entries in lists.items():
            place, w = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
            most = np.zeros(self.blocks)
            np.maximum.at(most, place // BLOCK, w)
            self.lists[t] = place, w, np.searchsorted(place, np.arange(self.blocks + 1) * BLOCK), most
        votes = np.array([self.vote(s, self.toxic[at]) for s, at in (self.nearest(v, own=i) for i, v in enumerate(vectors))])
        self.slope, self.shift = fit_logistic(votes, self.toxic)
        #: Score and evidence of texts that equal examples without terms.
        self.same = {text: self.judged(np.ones(len(e)), *np.array(sorted(e)).T) for text, e in same.items() if any(t for _, t in e)}

    @staticmethod
    def weights(count: Counter, idf: np.ndarray) -> dict[int, float]:
        vector = {t: (1 + np.log(n)) * idf[t] for t, n in count.items()}
        norm = np.sqrt(sum(w * w for w in vector.values()))
        return {t: w / norm for t, w in vector.items()}

    def nearest(self, vector: dict[int, float], own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and places of the nearest examples and of all as near as the last; ``own`` is left out."""
        terms = [(w, *self.lists[t]) for t, w in vector.items() if t in self.lists]
        most = sum((w * m for w, *_, m in terms), np.zeros(self.blocks))
        best, found = np.zeros(NEIGHBOURS), [(np.zeros(0), np.zeros(0, np.int64))]
        for b in np.argsort(-most, kind="stable").tolist():
            if most[b] <= 0 or most[b] < best[0] - 1e-9:
                break
            score = np.zeros(BLOCK)
            for w, place, weight, at, _ in terms:
                here = slice(at[b], at[b + 1])
                score[place[here] - b * BLOCK] += w * weight[here]
            hits = np.flatnonzero(score)
            hits = hits[hits != own - b * BLOCK]
            found.append((score[hits].round(12), hits + b * BLOCK))
            best = np.sort(np.concatenate([best, found[-1][0]]))[-NEIGHBOURS:]
        similarity, at = (np.concatenate(parts) for parts in zip(*found, strict=True))
        near = similarity >= best[0]
        similarity, at = similarity[near], at[near]
        order = np.lexsort((self.ids[at], -similarity))
        return similarity[order], at[order]

    @staticmethod
    def vote(similarity: np.ndarray, toxic: np.ndarray) -> float:
        return float((similarity * toxic).sum() / (similarity.sum() + 0.5))

    def judged(self, similarity: np.ndarray, ids: np.ndarray, toxic: np.ndarray) -> tuple[float, list[dict]]:
        """The score that these neighbours give, and the first of them as evidence."""
        p = 1 / (1 + np.exp(-self.slope * self.vote(similarity, toxic) - self.shift))
        shown = zip(ids[:NEIGHBOURS].tolist(), similarity.tolist(), toxic.tolist(), strict=False)
        return float(p), [{"doc_id": i, "similarity": s, "toxic": t} for i, s, t in shown]

    def score(self, count: Counter, text: str) -> tuple[float, list[dict]]:
        if not count:
            return self.same.get(digest(text), (self.base, [])) if self.same else (self.base, [])
        similarity, at = self.nearest(self.weights(count, self.idf))
        return self.judged(similarity, self.ids[at], self.toxic[at]) if len(at) else (self.base, [])


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of P(y = 1); a weak pull towards slope 4 keeps separable votes finite."""
    p = np.array([4.0, -2.0])
    a = np.stack([x, np.ones(len(x))], 1)
    for _ in range(30 if len(x) else 0):
        q = 1 / (1 + np.exp(-a @ p))
        h = (a * (q * (1 - q))[:, None]).T @ a + 0.05 * np.eye(2)
        p -= np.linalg.solve(h, a.T @ (q - y) + 0.05 * (p - [4.0, -2.0]))
    return float(max(p[0], 0.1)), float(p[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, score from 0 to 1, and the labelled examples that voted.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; rows with a NULL are left out, of repeated ids the higher
    label counts). Texts without telling terms, empty and NULL texts among them,
    get the share of toxic examples without such terms and no evidence, unless
    they equal a toxic example: then the examples with the same text vote.
    """
    examples = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    examples = examples.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    docs = docs.select("doc_id", "text")
    # At most MOST_EXAMPLES short rows, so the broadcast has a bound and no text is shuffled.
    labelled = docs.join(F.broadcast(examples), "doc_id")

    def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(b.column("text"), b.column("toxic").to_pylist(), strict=True):
                seen[toxic].update(beginnings(text.as_py() or ""))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)], ["term", "clean", "toxic"])

    size = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n, share = sum(size.values()), size.get(1, 0) / max(1, sum(size.values()))
    both = F.col("clean") + F.col("toxic")
    z = (F.col("toxic") - share * both) / F.sqrt(both * F.lit(max(share * (1 - share), 1e-9)))
    counted = labelled.mapInArrow(term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = counted.where((both >= LEAST_DOCS) & (F.col("toxic") >= LEAST_SHARE * both)).withColumn("z", z).where(F.col("z") >= LEAST_Z)
    terms = [r.term for r in telling.orderBy(F.desc("z"), "term").select("term").collect()] if 0 < share < 1 else []

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen, rows = TermFinder(terms), np.zeros(len(terms) + 1, np.int64), 0
        for b in batches:
            for text in b.column("text"):
                seen[list(find(text.as_py() or ""))] += 1
            rows += b.num_rows
        seen[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["term", "docs"])

    frequency = np.zeros(len(terms) + 1)
    for r in docs.mapInArrow(documents_with, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        frequency[r.term] = r.docs
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    def example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = TermFinder(terms)
        for b in batches:
            texts = [t.as_py() or "" for t in b.column("text")]
            counts = pa.array([list(find(t).items()) for t in texts], pa.map_(pa.int64(), pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("toxic"), counts, pa.array([digest(t) for t in texts], pa.binary())], ["doc_id", "toxic", "terms", "digest"])

    rows = labelled.mapInArrow(example_terms, "doc_id long, toxic int, terms map<long,long>, digest binary").collect() if n else []
    rows.sort(key=lambda r: (r.doc_id, str(sorted(r.terms.items()))))
    index = ExampleIndex(np.array([r.doc_id for r in rows], np.int64), np.array([r.toxic for r in rows], np.int64), [Counter(r.terms) for r in rows], idf, [bytes(r.digest) for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast((terms, index))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, index = shared.value
        find = TermFinder(terms)
        evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        for b in batches:
            texts = [t.as_py() or "" for t in b.column("text")]
            found = [index.score(find(t), t) for t in texts]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], evidence)], ["doc_id", "score", "evidence"])

    return docs.mapInArrow(scored, f"doc_id long, score double, evidence {EVIDENCE}")
