"""How the tokens of two tokenizers correspond in a corpus.

Where a token of both vocabularies ends at the same byte of a text, the two are
linked. How often a pair of ids is linked in the whole corpus tells a good
counterpart from a chance one.

The counts come from external sorting. A chunk of documents gives one run of its
distinct pairs, ordered by the second tokenizer's id and cut by that id into
buckets. A task merges the runs of one bucket through a heap, id by id, so that
it has all pairs of an id at once, and with them the highest count. Then it
answers every run with the totals of its pairs, in their order, which the
documents of that chunk add up. Runs are compressed and wait in a temporary file
of the task; a pair takes one entry a chunk, however common it is.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import steps, stored, text_bytes
from .pieces import Memory, cut, spread

#: Bytes of text in a chunk of documents.
CHUNK_BYTES = 4 << 20
#: Runs that are merged at once.
FAN_IN = 256
LOW = np.uint64(0xFFFFFFFF)

ROWS = "chunk long, bucket int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, data binary"
NAMES = [c.split()[0] for c in ROWS.split(", ")]


class Aligner:
    """Links between the tokens of short texts that begin and end at token borders of both tokenizers."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a, self.b = Tokenizer.from_str(first), sentencepiece.SentencePieceProcessor(model_proto=second)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        byte = self._byte_of(sorted(ByteLevel.alphabet()))
        entries = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(byte[c] for c in entry)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.memory = Memory(self.aligned, piece_bytes=500)

    @staticmethod
    def _byte_of(alphabet: list[str]) -> dict[str, int]:
        """Byte-level vocabularies write printable Latin-1 bytes as themselves and all others, in order, from U+0100 on."""
        own = {c: ord(c) for c in alphabet if ord(c) < 256}
        rest = sorted(set(range(256)) - set(own.values()))
        return own | dict(zip((c for c in alphabet if ord(c) >= 256), rest, strict=True))

    def aligned(self, texts: list[str]) -> list[tuple[bytes, int, int, str] | None]:
        """Per text: linked pairs (second id in the upper half), both numbers of tokens, and the groups as text.

        None if the tokens of one of the two don't give the text again.
        """
        found = []
        # The second tokenizer puts a space before every text, which all pieces have already.
        both = zip(texts, self.a.encode_batch_fast(texts, add_special_tokens=False), self.b.encode([x[1:] for x in texts], num_threads=1), strict=True)
        for text, a, b in both:
            a, raw = a.ids, text.encode()
            a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
                found.append(None)
                continue
            links, groups, i, j, start_i, start_j, x, y = [], [], 0, 0, 0, 0, 0, 0
            while i < len(a):
                if x <= y:
                    x, i = x + len(a_parts[i]), i + 1
                while y < x:
                    y, j = y + len(b_parts[j]), j + 1
                if x == y:
                    links.append(b[j - 1] << 32 | a[i - 1])
                    groups.append(",".join(map(str, a[start_i:i])) + "|" + ",".join(map(str, b[start_j:j])))
                    start_i, start_j = i, j
            found.append((np.array(links, np.uint64).tobytes(), len(a), len(b), ";".join(groups)))
        return found


@functools.cache
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


def _run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and counts of a run; its first half holds the steps from pair to pair."""
    pairs, counts = np.frombuffer(zstandard.decompress(data), np.uint64).reshape(2, -1)
    return np.cumsum(pairs, dtype=np.uint64), counts


def _as_run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return _packed(np.diff(pairs, prepend=np.uint64(0)), counts.astype(np.uint64))


def _rows(**columns) -> pa.RecordBatch:
    n = len(columns["data"])
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * n), t) for c, t in zip(NAMES, types, strict=True)], NAMES)


def _chunk(chunk: int, docs: pa.Array, spaced: pa.Array, aligner: Aligner, buckets: int) -> Iterator[pa.RecordBatch]:
    """The run of a chunk in buckets, then its documents with their links as positions in the run."""
    codes, texts, first = cut(spaced)
    values = aligner.memory(texts)
    broken = np.array([v is None for v in values], bool)
    bad = np.concatenate([[0], np.cumsum(broken[codes])])[first]
    usable = (np.diff(bad) == 0) & (np.diff(first) > 0)
    used = np.repeat(usable, np.diff(first))
    parts = [v or (b"", 0, 0, "") for v in values]
    links = np.frombuffer(b"".join(p[0] for p in parts), np.uint64)
    size = np.array([len(p[0]) // 8 for p in parts], np.int64)
    seen = np.bincount(codes[used], minlength=len(parts))
    # Within a bucket, pairs are ordered by the second tokenizer's id.
    pairs, place = np.unique(links, return_inverse=True)
    bucket = ((pairs >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    position = np.empty(len(order), np.uint32)
    position[order] = np.arange(len(order), dtype=np.uint32)
    counts = np.bincount(place, np.repeat(seen, size), len(pairs)).astype(np.int64)
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(ends))
    pairs, counts = pairs[order], counts[order]
    yield _rows(chunk=[chunk] * len(filled), bucket=filled, data=[_as_run(pairs[ends[k] : ends[k + 1]], counts[ends[k] : ends[k + 1]]) for k in filled])
    # Sums and groups of each document.
    a, b = (np.concatenate([[0], np.cumsum(np.array([p[k] for p in parts], np.int64)[codes])])[first] for k in (1, 2))
    at = np.concatenate([[0], np.cumsum(size[codes])])[first]
    placed = spread(position[place], size, codes) if len(codes) else np.zeros(0, np.uint32)
    of, code = [p[3] for p in parts], codes.tolist()
    sha, data = [], []
    for k, ok in enumerate(usable.tolist()):
        sha.append(hashlib.sha256(";".join([of[c] for c in code[first[k] : first[k + 1]]]).encode()).hexdigest() if ok else "")
        data.append(placed[at[k] : at[k + 1]].tobytes() if ok else b"")
    n = np.diff(at) * usable
    yield _rows(chunk=[chunk] * len(docs), doc_id=docs, n_a=np.diff(a) * usable, n_b=np.diff(b) * usable, n_groups=n, n_links=n, groups_sha256=sha, data=data)


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sorted runs with their summed counts, and whether none with the same second id has more."""
    def by_id(k: int) -> Iterator[tuple[int, int, int, int]]:
        ids = runs[k][0] >> np.uint64(32)
        cuts = [*np.flatnonzero(np.diff(ids, prepend=~ids[:1])).tolist(), len(ids)]
        for x, y in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(ids[x]), k, x, y

    def total(id_: int, parts: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        partners = np.concatenate([runs[k][0][x:y] for k, x, y in parts]) & LOW
        partners, place = np.unique(partners, return_inverse=True)
        counts = np.zeros(len(partners), np.uint64)
        np.add.at(counts, place, np.concatenate([runs[k][1][x:y] for k, x, y in parts]))
        return partners | np.uint64(id_ << 32), counts, counts == counts.max()

    out, current, parts = [], None, []
    for id_, *part in heapq.merge(*map(by_id, range(len(runs)))):
        if parts and id_ != current:
            out.append(total(current, parts))
            parts = []
        current = id_
        parts.append(part)
    out.append(total(current, parts))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of a bucket, the totals of its pairs: twice the count, plus one for the highest of its id."""
    def answer(bucket: int, spool, sizes: list[tuple[int, int]], runs: list) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = merged(runs)
        value = counts * np.uint64(2) + best
        spool.seek(0)
        for i in range(0, len(sizes), 1000):
            part = sizes[i : i + 1000]
            data = [_packed(value[np.searchsorted(pairs, _run(spool.read(n))[0])]) for _, n in part]
            yield _rows(chunk=[c for c, _ in part], bucket=[bucket] * len(part), data=data)

    current, spool, sizes, runs = None, None, [], []
    for b in batches:
        for bucket, chunk, data in zip(*(b.column(c).to_pylist() for c in ("bucket", "chunk", "data")), strict=True):
            if bucket != current:
                if runs:
                    yield from answer(current, spool, sizes, runs)
                    spool.close()
                current, spool, sizes, runs = bucket, tempfile.TemporaryFile(), [], []
            spool.write(data)
            sizes.append((chunk, len(data)))
            runs.append(_run(data))
            if len(runs) == FAN_IN:
                runs = [merged(runs)[:2]]
    if runs:
        yield from answer(current, spool, sizes, runs)
        spool.close()


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the totals of each document's links; the answers to a chunk come before its documents."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    current, answers, values = None, [], None
    for b in batches:
        best, sums, kept = [], [], []
        for i, (chunk, bucket, data) in enumerate(zip(*(b.column(c).to_pylist() for c in ("chunk", "bucket", "data")), strict=True)):
            if chunk != current:
                current, answers, values = chunk, [], None
            if bucket is not None:
                answers.append(np.frombuffer(zstandard.decompress(data), np.uint64))
                continue
            if values is None:
                values, answers = np.concatenate([*answers, np.zeros(0, np.uint64)]).astype(np.int64), []
            mine = values[np.frombuffer(data, np.uint32)]
            kept.append(i)
            best.append(int((mine & 1).sum()))
            sums.append(int((mine >> 1).sum()))
        docs = b.take(pa.array(kept, pa.int64()))
        columns = [docs.column(c) for c in names] + [pa.array(best, pa.int64()), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*names, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, buckets: int | None = None) -> DataFrame:
    """Aligns the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) in every text.

    Reads ``doc_id`` and ``text``. Returns per row doc_id, n_a and n_b (tokens),
    n_groups (stretches between common token ends), n_links, n_best (links whose
    pair is the most frequent one of its B id, ties included), count_sum (how often
    the links' pairs occur in the corpus, added up) and groups_sha256. Texts that are
    NULL, empty or not given back by their tokens have zeros and no digest. Both
    tokenizers see the text with a space before it. ``buckets`` (default: the number
    of shuffle partitions) is the number of tasks that the counting can use.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(first_file, encoding="utf-8") as a, open(second_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, chunk = _aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            _, at = text_bytes(batch.column("spaced"))
            for i, j in steps(at, CHUNK_BYTES):
                part = batch.slice(i, j - i)
                yield from _chunk(chunk, part.column("doc_id"), part.column("spaced"), aligner, buckets)
                chunk += 1

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), F.col("text")))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), spaced.alias("spaced")).mapInArrow(aligned, ROWS), "aligned-documents")
    runs = rows.where(F.col("bucket").isNotNull()).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    answers = runs.select("bucket", "chunk", "data").mapInArrow(_answers, ROWS)
    both = answers.unionByName(rows.where(F.col("bucket").isNull()))
    both = both.repartition("chunk").sortWithinPartitions("chunk", F.col("bucket").asc_nulls_last())
    return both.mapInArrow(_contributions, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
