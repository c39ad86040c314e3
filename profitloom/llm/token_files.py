"""Token-id files: texts as ids, packed into 64-bit words and written in document order.

File format. A folder ``ids`` of Parquet files, one row per document in
ascending ``doc_id`` order, and a folder ``parts`` with the number of ids before
each part. A row's ids are packed by Simple-8b into little-endian 64-bit words:
the top 4 bits select how many ids of which width the other 60 bits hold, first
id lowest. Selector 0 is the escape for an id of over 60 bits: the whole next
word is that id. ``blocks`` holds, for each block of 256 words, the number of
ids before it and whether its first word is such an escaped id (lowest bit), so
that any range of ids decodes by itself.
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .frames import steps, text_bytes

#: Width of an id and ids in a word, by selector from 1.
LAYOUTS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1)]
COUNTS = np.array([0, *(n for _, n in LAYOUTS), 0])
BLOCK_WORDS = 256
END_ID = 0
#: Pieces of text whose ids a worker process remembers.
REMEMBERED = 1_000_000

PIECES = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
CONTROLS = "\x0b\x0c\x1c\x1d\x1e\x1f"
UNUSUAL = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200d\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")


def pack(ids: np.ndarray, at: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Words and block offsets of each row ``ids[at[i]:at[i+1]]`` of unsigned 64-bit ids."""
    n = len(ids)
    here = np.arange(n)
    left = np.repeat(at[1:], np.diff(at)) - here
    select = np.where(ids >> np.uint64(60) == 0, np.uint8(len(LAYOUTS)), np.uint8(0))
    top = int(ids.max()).bit_length() if n else 0
    fit = np.flatnonzero(select)
    for s in range(len(LAYOUTS) - 1, 0, -1):  # what fits more and narrower ids fits all layouts before
        width, k = LAYOUTS[s - 1]
        fit = fit[left[fit] >= k]
        if width < top and len(fit):
            wide = np.zeros(n + 1, np.int32)
            np.cumsum(ids >= np.uint64(1 << width), out=wide[1:])
            fit = fit[wide[fit + k] == wide[fit]]
        select[fit] = s
    count = np.where(select, COUNTS[select], 1)
    following = (here + count).tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = following[i]
    first = np.array(starts, np.int64)
    chosen = select[first]
    escaped = chosen == 0
    place = np.arange(len(first)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(first) + int(escaped.sum()), np.uint64)
    before = np.zeros(len(words), np.int64)
    before[place], before[place[escaped] + 1] = first * 2, first[escaped] * 2 + 1
    words[place[escaped] + 1] = ids[first[escaped]]
    for s, (width, k) in enumerate(LAYOUTS, 1):
        i = first[chosen == s]
        word = np.full(len(i), s << 60, np.uint64)
        for j in range(k if len(i) else 0):
            word |= ids[i + j] << np.uint64(width * j)
        words[place[chosen == s]] = word
    cut = np.concatenate([place, [len(words)]])[np.searchsorted(first, at)]
    return [(words[a:b].tobytes(), (before[a:b:BLOCK_WORDS] - 2 * s).tobytes()) for a, b, s in zip(cut[:-1], cut[1:], at[:-1], strict=True)]


def unpack(words: bytes, blocks: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one row; only the blocks that hold them are decoded."""
    all_words, before = np.frombuffer(words, np.uint64), np.frombuffer(blocks, np.int64)
    if not len(all_words):
        return np.zeros(0, np.uint64)
    low = max(0, int(np.searchsorted(before >> 1, start, "right")) - 1)
    high = len(before) if stop is None else max(low + 1, int(np.searchsorted(before >> 1, stop)))
    w = all_words[low * BLOCK_WORDS : high * BLOCK_WORDS + 1]
    w = w if high < len(before) and before[high] & 1 else w[: (high - low) * BLOCK_WORDS]
    skip = int(before[low] >> 1)
    return word_ids(w, bool(before[low] & 1))[start - skip : None if stop is None else stop - skip]


def word_ids(words: np.ndarray, escaped: bool = False) -> np.ndarray:
    """All ids of consecutive words; ``escaped`` says that the first word is one whole id."""
    select = (words >> np.uint64(60)).astype(np.int64)
    raw = np.concatenate([[escaped], select[:-1] == 0])  # its own top bits are never 0
    count = np.where(raw, 1, COUNTS[select])
    out = np.zeros(int(count.sum()), np.uint64)
    place = np.cumsum(count) - count
    out[place[raw]] = words[raw]
    for s, (width, k) in enumerate(LAYOUTS, 1):
        here = np.flatnonzero((select == s) & ~raw)
        if len(here):
            shifts = np.arange(0, width * k, width, dtype=np.uint64)
            out[place[here][:, None] + np.arange(k)] = (words[here][:, None] >> shifts) & np.uint64((1 << width) - 1)
    return out


@functools.cache
def encoder(definition: str) -> Encoder:
    """One encoder a worker process, so that its tasks share what it remembers."""
    return Encoder(definition)


class Encoder:
    """Ids of whole texts by a tokenizer with byte-level splitting, remembering those of recurring pieces.

    The tokenizer never joins a character and white space after it in one token,
    so a text cut before its white space gives the ids of the whole. Texts with
    white space that libraries judge differently, or with a marker of special
    tokens, go to the tokenizer whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(definition), {}

    def whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        parts = [None if self.unusual(x) else PIECES.findall(x) for x in texts]
        new = list({x for p in parts if p for x in p if x not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            new = list({x for p in parts if p for x in p})
            self.known.clear()
        self.known.update(zip(new, self.whole(new), strict=True))
        get = self.known.__getitem__
        ids = [self.whole([x])[0] if p is None else b"".join(map(get, p)) for x, p in zip(texts, parts, strict=True)]
        return [np.frombuffer(x, np.uint32) for x in ids]

    @staticmethod
    def unusual(text: str) -> bool:
        return "<|" in text or (any(x in text for x in CONTROLS) if text.isascii() else UNUSUAL.search(text) is not None)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text, end it with id 0, and write the ids to ``path`` in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text``. A NULL text is empty and holds the end id
    alone; a NULL id comes first; rows that share an id follow each other in text order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = encoder(definition.value), 0
        end = np.array([END_ID], np.uint32)

        def batch(doc: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal before
            size = np.array([len(x) for x in ids])
            at = np.concatenate([[0], np.cumsum(size)])
            words, blocks = zip(*pack(np.concatenate(ids).astype(np.uint64), at), strict=True)
            out = [doc, pa.array(at[:-1] + before), pa.array(size), pa.array(words, pa.binary()), pa.array(blocks, pa.binary())]
            before += int(at[-1])
            return pa.RecordBatch.from_arrays(out, ["doc_id", "start_in_part", "n_tokens", "words", "blocks"])

        for b in batches:
            _, at = text_bytes(b.column("text"))
            for i, j in steps(at):
                part = b.slice(i, j - i)
                ids = [np.concatenate([x, end]) for x in encode(part.column("text").fill_null("").to_pylist())]
                yield batch(part.column("doc_id"), ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(encoded, "doc_id long, start_in_part long, n_tokens long, words binary, blocks binary")
    rows.withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(f"{path}/ids")
    # One row a part: the running sum over parts is as small as the list of files.
    parts = docs.sparkSession.read.parquet(f"{path}/ids").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files: doc_id, start (ids of all documents before it), n_tokens, words, blocks."""
    parts = spark.read.parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/ids").join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "words", "blocks")


def id_digests(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32: the CRC-32 of the decoded ids as little-endian 32-bit integers."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                b = batch.slice(i, 256)
                ids = word_ids(np.frombuffer(b"".join(b.column("words").to_pylist()), np.uint64)).astype("<u4")
                cut = np.split(ids, np.cumsum(b.column("n_tokens").to_numpy())[:-1])
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("start"), pa.array([len(x) for x in cut]), pa.array([zlib.crc32(x) for x in cut], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "words").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write token files (by default in the session's shared folder), read them back and return their digests."""
    path = path or f"{work_dir(docs.sparkSession)}/token-ids-{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer_file, path)
    return id_digests(read_token_files(docs.sparkSession, path))
