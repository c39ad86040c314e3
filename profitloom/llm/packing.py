"""Packing documents into training sequences of a fixed length.

Each document is encoded and cut where it exceeds a sequence. The plan of the
packing needs only the histogram of the pieces' lengths, which has at most one
entry for each length: the longest pieces are placed first, as many as fit into
the sequences that are filled least so far. All sequences with the same lengths
in them form one pattern with a count, so planning takes the same time for any
corpus. The pieces of a length are numbered, and each finds its place by its number.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .frames import steps, text_bytes
from .pieces import Memory, ids_of

END_ID = 2
STEP_BYTES = 8 << 20

PLACES = "length int, first_rank long, after_rank long, sequence_id long, each int, offset long"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, rank long"


def plan(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, rank after the last, first sequence, pieces in each, offset).

    The pieces of one length from the first rank on fill consecutive sequences,
    ``each`` of them side by side from ``offset``.
    """
    places, sequences = [], 0
    open_by_free: dict[int, list[tuple[int, int]]] = {}  # free space: ranges of sequences with it
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = max(open_by_free, default=0)
            if free < length:
                free, each = size, min(size // length, left)
                first, count = sequences, left // each
                sequences += count
            else:
                each = min(free // length, left)
                first, found = open_by_free[free].pop()
                count = min(found, left // each)
                if count < found:
                    open_by_free[free].append((first + count, found - count))
                if not open_by_free[free]:
                    del open_by_free[free]
            places.append((length, rank, rank + count * each, first, each, size - free))
            open_by_free.setdefault(free - each * length, []).append((first, count))
            rank, left = rank + count * each, left - count * each
    return places


@functools.cache
def _memory(definition: str) -> Memory:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return Memory(lambda texts: [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def encoded_pieces(docs: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """Pieces of at most ``size`` ids, each with its number among the pieces of its length in the same part."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, seen = _memory(definition.value), np.zeros(size + 1, np.int64)
        for b in batches:
            _, offsets = text_bytes(b.column("text"))
            for i, j in steps(offsets, STEP_BYTES):
                ids, at = ids_of(b.column("text").slice(i, j - i), memory, lower=True)
                ids = np.insert(ids, at[1:], np.uint32(END_ID)).astype("<u4")
                at = at + np.arange(len(at))
                n = np.diff(at)
                doc = np.repeat(np.arange(len(n)), -(-n // size))
                start = (np.arange(len(doc)) - np.searchsorted(doc, doc)) * size
                length = np.minimum(n[doc] - start, size)
                order = np.argsort(length, kind="stable")
                among = np.arange(len(doc)) - np.searchsorted(length[order], length[order])
                rank = np.empty(len(doc), np.int64)
                rank[order] = among + seen[length[order]]
                seen += np.bincount(length, minlength=size + 1)
                begin = at[doc] + start
                crc = [zlib.crc32(ids[x:y]) for x, y in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(i, j - i).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(n[doc]), pa.array(rank)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank"])

    schema = ", ".join(c for c in PIECES.split(", ") if c != "part int")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema).withColumn("part", F.spark_partition_id())


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096) -> DataFrame:
    """Packs all documents into sequences of at most ``size`` tokens; one row for each piece of a document.

    Reads ``doc_id`` and ``text``. Every document ends with id 2, so that one
    without text (NULL or empty) is one token. Equal rows are separate documents.
    Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens,
    sequence_id, and offset within the sequence.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/packed-pieces-{uuid.uuid4().hex}"
    # Written once: numbers within a part hold only as long as the parts stay as they are.
    encoded_pieces(docs, tokenizer_file, size).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    parts = pieces.groupBy("length", "part").count()
    histogram = {int(r.length): r.n for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(plan(histogram, size), PLACES)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    places = F.broadcast(places.withColumnRenamed("length", "_length"))  # its size depends on ``size`` alone
    found = (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("after_rank"))
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(places, found).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence_id") + F.expr("(rank - first_rank) div each")).alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"))
