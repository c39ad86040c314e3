"""Benchmark items inside documents: MinHash containment search with exact verification.

A short item inside a long document hardly changes the document's own MinHash,
so the search compares the other way round. Each item keeps its smallest shingle
hashes, as many as its size allows to be missing and one more. A document that
contains enough of the item holds at least one of them, however long it is.
Candidates are then verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored
from .native_shingles import small_side, with_shingles

#: An item has leaked if a document holds at least this percentage of its shingles.
LEAST_PERCENT = 80


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, text_key (a hash of the text), item_id, n_shared, n_shingles
    and containment. Reads ``doc_id`` and ``text``, ``item_id`` and ``text``.
    Items under five words only match texts that consist of them; empty and NULL
    texts match nothing. Rows that repeat both id and text give one pair.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = with_shingles(items.select("item_id", "text"), "text", "all").select("item_id", F.sort_array(F.array_distinct("all")).alias("item")).where(F.size("item") > 0).distinct()
    items = stored(items.withColumn("n", F.size("item")).withColumn("size_class", F.floor(F.log2("n")).cast("int")).withColumn("item_key", F.xxhash64("item_id", "item")), "items")
    allowed = F.expr(f"n - cast(ceil({LEAST_PERCENT} * n / 100) as int) + 1")
    sketches = items.select("item_key", "size_class", F.explode(F.slice("item", F.lit(1), allowed)).alias("shingle"))
    # The largest hash that any size class keeps: larger ones of a document can't meet a sketch.
    limits = [r.high for r in sketches.groupBy("size_class").agg(F.max("shingle").alias("high")).collect()]
    shingled = with_shingles(docs, "text", "found")
    hits = shingled.select("text_key", F.explode(F.filter("found", lambda h: h <= F.lit(max(limits, default=-(2**63))))).alias("shingle"))
    candidates = stored(hits.join(small_side(sketches), "shingle").select("text_key", "item_key").distinct(), "candidates")
    # Few texts are candidates: their keys go to the documents, which are not shuffled for them.
    texts = docs.join(small_side(candidates.groupBy("text_key").agg(F.collect_set("item_key").alias("keys"))), "text_key")
    texts = with_shingles(texts, "text", "found").select("doc_id", "text_key", F.array_distinct("found").alias("found"), F.explode("keys").alias("item_key"))
    pairs = texts.join(small_side(items), "item_key").withColumn("n_shared", F.size(F.array_intersect("item", "found")))
    pairs = pairs.where(F.col("n_shared") * 100 >= F.col("n") * LEAST_PERCENT)
    return pairs.select("doc_id", "text_key", "item_id", "n_shared", F.col("n").alias("n_shingles"), (F.col("n_shared") / F.col("n")).alias("containment")).distinct()


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    leaked = stored(find_leaks(docs, items).select("text_key").distinct(), "leaked")
    keyed = docs.select(F.struct(*docs.columns).alias("doc")).withColumn("text_key", F.xxhash64("doc.text"))
    return keyed.join(leaked, "text_key", "left_anti").select("doc.*")
