"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in hashed order, are one stream of words, cut into
blocks of equal size. The schedule is a row of slots. Slot k belongs to the
source in whose interval the k-th golden-ratio point falls, where intervals are
as long as the sources' targets in blocks. So the sources alternate evenly, and
any stretch of the schedule has nearly the wanted shares. The r-th slot of a
source takes its r-th block; after the last block the stream begins anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import stored

WEIGHTS = (3, 1, 2)
#: Words of the mix, and most words taken from a source, against what there is.
TOTAL, MOST = 1.5, 2.0
BLOCK_WORDS = 256
#: Two neighbours in the Fibonacci sequence; their ratio is golden, and steps of it stay exact in whole numbers.
STEP, CIRCLE = 1_548_008_755_920, 2_504_730_781_961
#: Slots a needed block: n points leave no gap over 1.9 / n, so among 3 n points every n-th part has one.
SLOTS = 3
#: Cells of the unit interval, by which points meet intervals, and stretches for running sums.
CELLS, STRETCHES = 4096, 4096
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds to (source, source_size) its number ``source_no`` and its ``target`` in words.

    Weights repeat in the order of the names' code points, NULL last. Targets
    are in proportion to the weights, except for sources that reach ``MOST``
    times their size: filled from the first to reach it, they pass the rest on.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    no = F.row_number().over(ordered) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    s = sizes.withColumn("source_no", no).withColumn("weight", F.element_at(weights, F.col("source_no") % len(WEIGHTS) + 1))
    s = s.withColumn("most", F.col("source_size") * MOST)
    full_at = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, onwards = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * TOTAL - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    s = s.withColumn("level", left / F.sum("weight").over(onwards))
    level = F.min_by(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("most") / F.col("weight"))).over(everything)
    return s.withColumn("target", F.least("most", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).select("source", "source_no", "source_size", "target")


def golden_point(slot: Column) -> Column:
    """The slot's golden-ratio point from 0 to 1, exact for up to 2**40 slots.

    The slot is multiplied in two halves of 20 bits, so that no product leaves 64 bits.
    """
    low, high = slot % (1 << 20), F.shiftright(slot, 20)
    return (low * STEP + high * (STEP * (1 << 20) % CIRCLE)) % CIRCLE / CIRCLE


def mix_sources(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key, size, source_size, target (both of its source), taken.

    Reads ``doc_id``, ``text`` and ``source``. ``size`` counts words, 0 for NULL;
    ``taken`` is how many of them the mix takes, repeats counted, at most twice
    the size. Documents without a source are a source of their own. Rows that
    repeat others count and are taken by themselves. Reruns agree.
    """
    text_key = F.xxhash64("text")
    sized = stored(docs.select("doc_id", text_key.alias("text_key"), "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", text_key, F.lit(29)).alias("turn"), F.monotonically_increasing_id().alias("row")), "sized")
    sources = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")

    # Running sums in two steps, so that no task orders a whole source.
    stretch = F.shiftrightunsigned("turn", 52)
    placed = sized.join(sources, sized.source.eqNullSafe(sources.source)).drop("source").withColumn("stretch", stretch)
    sums = placed.groupBy("source_no", "stretch").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    within = Window.partitionBy("source_no", "stretch").orderBy("turn", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("end", F.sum("size").over(within)).join(sums, ["source_no", "stretch"]).withColumn("end", F.col("begin") + F.col("end")).withColumn("start", F.col("end") - F.col("size"))

    slots = schedule(sources).select("source_no", "block", "words")
    blocks = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(end - 1) div {BLOCK_WORDS}")))
    pieces = placed.select("row", "doc_id", "text_key", "size", "source_no", "source_size", "target", "start", "end", F.explode_outer(blocks).alias("block"))
    first = F.col("block") * BLOCK_WORDS
    words = F.when(F.col("words").isNotNull(), F.greatest(F.lit(0), F.least(F.col("end"), first + F.col("words")) - F.greatest("start", first)))
    joined = pieces.join(slots, ["source_no", "block"], "left")
    rows = joined.groupBy("row", "doc_id", "text_key", "size", "source_size", "target").agg(F.coalesce(F.sum(words), F.lit(0)).cast("long").alias("taken"))
    return rows.drop("row")


def schedule(sources: DataFrame) -> DataFrame:
    """The slots that take words: slot, source_no, block of the source and words taken from its begin."""
    size, block = F.col("source_size"), BLOCK_WORDS
    whole = F.expr("cast(floor(target / greatest(source_size, 1)) as long)")
    count = F.ceil(size / block)
    s = sources.where("target > 0").withColumn("blocks", count).withColumn("needed", whole * count + F.ceil((F.col("target") - whole * size) / block))
    run = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("total", F.sum("needed").over(Window.partitionBy())).withColumn("high", F.sum("needed").over(run) / F.col("total")).withColumn("low", F.col("high") - F.col("needed") / F.col("total"))
    s = stored(s, "intervals")
    total = s.agg(F.max("total")).first()[0] or 0
    cells = s.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = sources.sparkSession.range(SLOTS * total).withColumnRenamed("id", "slot").withColumn("point", golden_point(F.col("slot"))).withColumn("cell", F.floor(F.col("point") * CELLS))
    slots = points.join(cells, "cell").where("point >= low AND point < high").select("slot", "source_no", "source_size", "target", "blocks", "needed", F.expr("slot div 65536").alias("stretch"))
    counts = slots.groupBy("source_no", "stretch").count()
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_no", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    rank = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    slots = slots.withColumn("rank", rank).join(counts, ["source_no", "stretch"]).withColumn("rank", F.col("rank") + F.col("begin")).where("rank < needed")
    slots = slots.withColumn("block", F.col("rank") % F.col("blocks"))
    before = F.expr("rank div blocks") * size + F.col("block") * block
    return slots.withColumn("words", F.least(F.lit(block), F.round(F.col("target") - before)).cast("long")).where("words > 0")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, once, twice or not at all, with all their columns.

    A document that the mix takes in part stays whole if that is at least half
    of it. Documents without words belong to no block and are left out. Rows
    that repeat both id and text are taken equally often.
    """
    taken = mix_sources(docs).where("taken > 0").select("doc_id", "text_key", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    taken = stored(taken.groupBy("doc_id", "text_key").agg(F.round(F.avg("times")).cast("int").alias("times")).where("times > 0"), "taken")
    keyed = docs.select(F.struct(*docs.columns).alias("doc")).withColumn("text_key", F.xxhash64("doc.text"))
    joined = keyed.join(taken, keyed.text_key.eqNullSafe(taken.text_key) & F.col("doc.doc_id").eqNullSafe(taken.doc_id))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")
