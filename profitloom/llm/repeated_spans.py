"""Removal of byte strings that already occur in an earlier document.

A string of 50 bytes counts as repeated in a document when it also starts
somewhere in a document with a smaller id. Strings get names that grow by
doubling and sorting, as in prefix doubling, and positions leave as soon as
their name is unique:

1. Every string of 50 bytes is named by the smallest hash among its 24-byte
   substrings. Neighbouring strings mostly share that name, so a run of them is
   one row: the short name and the hash of the run's whole text.
2. Spark sorts the rows by short name. Names of a single document end here. A
   run whose whole text is known from an earlier document is repeated throughout.
3. Runs that share the short name but not the whole text are named again by all
   their 50-byte strings, which decides the rest exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import mixed, powers, prefix_sums, span_hashes, stored, text_bytes

SPAN = 50
GRAM = 24
#: Longer texts are handled in pieces of this size that overlap by one string.
PIECE_BYTES = 1 << 20


def pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The column's bytes in bounded pieces: data, offsets of the rows in it, and the first row's number."""
    data, at = text_bytes(column)
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + PIECE_BYTES, "right")) - 1)
        for a in range(at[i], max(at[i] + 1, at[j] - SPAN + 1), PIECE_BYTES) if j == i + 1 else [at[i]]:
            b = min(at[j], a + PIECE_BYTES + SPAN - 1) if j == i + 1 else at[j]
            yield data[a:b], np.clip(at[i : j + 1], a, b) - a, i
        i = j


def runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 50-byte strings with one short name: row, first and past-last start, short name, hash of the text."""
    n = len(data) - SPAN + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_sums(data)
    least = mixed((sums[GRAM:] - sums[:-GRAM]) * powers(len(sums))[1][:-GRAM])
    for step in (1, 2, 4, 8, SPAN - GRAM - 15):
        least = np.minimum(least[:-step], least[step:])
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    whole = np.arange(SPAN, n + SPAN) <= at[1:][row]
    same = whole[1:] & whole[:-1] & (least[1:] == least[:-1])
    start = np.flatnonzero(whole & ~np.concatenate([[False], same]))
    end = np.flatnonzero(whole & ~np.concatenate([same, [False]])) + 1
    return row[start], start, end, least[start], span_hashes(sums, start, end + SPAN - 1)


def run_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for data, at, i in pieces(batch.column("text")):
            row, _, _, short, full = runs(data, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (short.view(np.int64), full.view(np.int64), doc[i + row])], ["short", "full", "doc"])


def in_rows(row: np.ndarray, value: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value stands in the list of its row."""
    lists = lists.cast(pa.large_list(pa.int64()))
    of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    known = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    salt = lambda r: mixed(r.astype(np.uint64) + np.uint64(1))
    return np.isin(value ^ salt(row), known ^ salt(of)) if len(known) else np.zeros(len(value), bool)


def string_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 50-byte strings of the runs whose hashes are in ``open``, each once a document."""
    for batch in batches:
        doc = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for data, at, i in pieces(batch.column("text")):
            row, start, end, short, full = runs(data, at)
            keep = in_rows(row, full, batch.column("open").slice(i, len(at) - 1))
            row, start, end, short = row[keep], start[keep], end[keep], short[keep]
            if not len(row):
                continue
            size = end - start
            each = np.repeat(np.arange(len(row)), size)
            p = np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size) + start[each]
            names = _distinct(row[each], short[each], span_hashes(prefix_sums(data), p, p + SPAN))
            yield pa.RecordBatch.from_arrays([pa.array(names[1].view(np.int64)), pa.array(names[2].view(np.int64)), pa.array(doc[i + names[0]])], ["short", "string", "doc"])


def _distinct(row: np.ndarray, short: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((string, row))
    row, short, string = row[order], short[order], string[order]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (string[1:] != string[:-1])])
    return row[new], short[new], string[new]


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        change = np.zeros(len(data) + 1, np.int32)
        base = 0
        seen = -1
        for part, where, i in pieces(batch.column("text")):
            base = at[i] if i != seen else base + PIECE_BYTES
            seen = i
            row, start, end, _, full = runs(part, where)
            hit = in_rows(row, full, batch.column("runs").slice(i, len(where) - 1))
            np.add.at(change, base + start[hit], 1)
            np.add.at(change, base + end[hit] + SPAN - 1, -1)
            strings = batch.column("strings").slice(i, len(where) - 1)
            if len(strings.flatten()):
                p = np.arange(max(0, len(part) - SPAN + 1))
                of = np.repeat(np.arange(len(where) - 1), np.diff(where))[: len(p)]
                named = np.diff(strings.cast(pa.large_list(pa.int64())).offsets.to_numpy()) > 0
                whole = named[of] & (p + SPAN <= where[1:][of])
                p, of = p[whole], of[whole]
                p = p[in_rows(of, span_hashes(prefix_sums(part), p, p + SPAN), strings)]
                np.add.at(change, base + p, 1)
                np.add.at(change, base + p + SPAN, -1)
        gone = np.cumsum(change[:-1]) > 0
        first = gone & ~np.concatenate([[False], gone[:-1]])
        first[at[:-1][at[:-1] < at[1:]]] = gone[at[:-1][at[:-1] < at[1:]]]
        total, spans = (np.concatenate([[0], np.cumsum(x)])[at] for x in (gone, first))
        digests = [hashlib.sha256(data[a:b][~gone[a:b]] if r else data[a:b]).hexdigest() for a, b, r in zip(at[:-1], at[1:], np.diff(total), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in (np.diff(at), np.diff(total), np.diff(spans), digests))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many are removed in how many spans, and the SHA-256 of what stays.

    Reads ``doc_id`` and ``text``; other columns don't matter. A NULL text is
    empty. Strings repeated only within one id stay, also over several rows of
    that id. A NULL id is neither smaller nor larger than others: such a text
    stays whole and makes no other text repeated. Short texts and empty tables
    give no names and lose nothing.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id IS NOT NULL").mapInArrow(run_names, "short long, full long, doc long").repartition("short")
    by_short, by_full = Window.partitionBy("short"), Window.partitionBy("short", "full")
    ranked = stored(
        named.select("*", F.min("doc").over(by_full).alias("first"), (F.min("doc").over(by_short) != F.max("doc").over(by_short)).alias("shared"), (F.min("full").over(by_short) != F.max("full").over(by_short)).alias("differ"))
        .where("shared AND (doc > first OR differ)").select("doc", "full", (F.col("doc") > F.col("first")).alias("repeated")),
        "span-runs")
    texts = docs.repartition("doc_id")
    lists = ranked.groupBy(F.col("doc").alias("doc_id")).agg(
        F.collect_set(F.when(F.col("repeated"), F.col("full"))).alias("runs"), F.collect_set(F.when(~F.col("repeated"), F.col("full"))).alias("open"))
    strings = texts.join(lists.where(F.size("open") > 0).select("doc_id", "open"), "doc_id").mapInArrow(string_names, "short long, string long, doc long")
    first = F.min("doc").over(Window.partitionBy("short", "string"))
    strings = strings.repartition("short").withColumn("first", first).where("doc > first").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set("string").alias("strings"))
    none = F.array().cast("array<long>")
    found = texts.join(lists.select("doc_id", "runs"), "doc_id", "left").join(strings, "doc_id", "left")
    return found.select("doc_id", "text", F.coalesce("runs", none).alias("runs"), F.coalesce("strings", none).alias("strings")).mapInArrow(
        cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
