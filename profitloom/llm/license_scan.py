"""License notices in texts: MinHash bands over overlapping windows, then exact containment.

Every two neighbouring shingles of a text are a window, and so are those of each
notice. A window has one minimum in each of two hash orders, its bands. The
orders are each other's reverse, so every shingle is the least of its window in
one of them. This makes the collision certain even for a notice of a single
shingle; longer notices share whole windows with the text. The notices that a
band retrieves are verified by the exact share of their shingles in the text.
Licenses named by SPDX identifier lines are read from the lines themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_notices import NOTICES
from .native_shingles import PUNCTUATION, small_side, with_shingles

#: One order of the hashes for each band, given by the bits that are turned before comparing.
ORDERS = (0, -1)
#: A notice is present if the text holds at least this percentage of its shingles.
LEAST_PERCENT = 80
#: Notices are compared with every text, so their number is bounded.
MOST_NOTICES = 2000
IDENTIFIERS = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"


def windows(shingles: Column, order: int) -> Column:
    """The minimum of each two neighbouring shingles in one hash order; the last one stands alone."""
    return F.zip_with(shingles, F.slice(shingles, F.lit(2), F.greatest(F.size(shingles), F.lit(1))), lambda a, b: F.least(a.bitwiseXOR(F.lit(order)), b.bitwiseXOR(F.lit(order))))


def identified(text: Column) -> Column:
    """The licenses in a text's SPDX identifier lines, without exceptions and "only" or "or later"."""
    lines = F.regexp_replace(F.concat_ws(" ", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(IDENTIFIERS), 1)), r"\sWITH\s+[^\s)]+", "")
    names = F.filter(F.regexp_extract_all(lines, F.lit("[A-Za-z0-9.+-]+"), 0), lambda x: ~x.isin("OR", "AND"))
    return F.array_distinct(F.transform(names, lambda x: F.regexp_replace(x, r"(-only|-or-later|\+)?\.*$", "")))


def outdone(b: Column, a: Column) -> Column:
    """Whether notice ``a`` matches better and ``b`` has too little in the text beyond what both notices say."""
    better = (a.containment > b.containment) | ((a.containment == b.containment) & (a.n_shared > b.n_shared))
    own, found = (F.size(F.array_except(x, a.notice_shingles)) for x in (b.notice_shingles, b.met))
    return ~a.license.eqNullSafe(b.license) & better & ((own == 0) | (found * 100 < own * LEAST_PERCENT))


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """One row for each license found in a text: doc_id, license, notice, n_shared, n_shingles, containment.

    Reads ``doc_id`` and ``text``; ``notices`` has ``license`` and ``text``, by
    default the notices of this package. Case and punctuation don't matter. Of
    several notices of one license, or of one passage, the best match is returned;
    an SPDX identifier line is a full match. Notices under five
    words only match texts that consist of them; empty and NULL texts have none.
    Each row of ``docs`` is searched by itself, repeated rows too.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(NOTICES, "license string, text string") if notices is None else notices
    notices = with_shingles(notices.select("license", "text"), "text", "notice_shingles", PUNCTUATION).where(F.size("notice_shingles") > 0).distinct()
    rows = notices.select("license", F.col("text").alias("notice"), F.array_distinct("notice_shingles").alias("notice_shingles"), *[windows(F.col("notice_shingles"), o).alias(f"b{i}") for i, o in enumerate(ORDERS)]).limit(MOST_NOTICES + 1).collect()
    if len(rows) > MOST_NOTICES:
        raise ValueError(f"more than {MOST_NOTICES} notices")
    bands = [np.array(sorted({x for r in rows for x in r[f"b{i}"]}), np.int64) for i in range(len(ORDERS))]
    retrieved = spark.createDataFrame([(i, x, r.license, r.notice, r.notice_shingles) for r in rows for i in range(len(ORDERS)) for x in set(r[f"b{i}"])], "band int, least long, license string, notice string, notice_shingles array<long>")

    shingled = with_shingles(docs.select("doc_id", "text"), "text", "shingles", PUNCTUATION).withColumn("named", identified(F.col("text"))).drop("text").withColumn("row", F.monotonically_increasing_id())
    def retrieve(band: int) -> Column:
        met = F.array_intersect(windows(F.col("shingles"), ORDERS[band]), F.lit(bands[band]))
        return F.transform(met, lambda x: F.struct(F.lit(band).alias("band"), x.alias("least")))

    found = F.concat(*[retrieve(band) for band in range(len(ORDERS))])
    hits = shingled.withColumn("hits", found).where((F.size("hits") > 0) | (F.size("named") > 0))
    known = np.array(sorted({x for r in rows for x in r.notice_shingles}), np.int64)
    shared = hits.select("doc_id", "row", "named", F.array_intersect("shingles", F.lit(known)).alias("shingles"), F.explode_outer("hits").alias("hit"))
    shared = shared.select("doc_id", "row", "named", "shingles", "hit.*").join(small_side(retrieved), ["band", "least"], "left")
    shared = shared.withColumn("met", F.array_intersect("notice_shingles", "shingles")).withColumn("n_shared", F.size("met")).withColumn("n_shingles", F.size("notice_shingles"))
    match = F.struct((F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_shared", "n_shingles", "notice", "license", "met", "notice_shingles")
    enough = F.col("notice").isNotNull() & (F.col("n_shared") * 100 >= F.col("n_shingles") * LEAST_PERCENT)
    matched = shared.groupBy("row", "doc_id").agg(F.first("named").alias("named"), F.collect_set(F.when(enough, match)).alias("matches"))
    kept = F.filter("matches", lambda b: ~F.exists("matches", lambda a: outdone(b, a)))
    fields = ("containment", "n_shared", "n_shingles", "notice", "license")
    lines = F.transform("named", lambda x: F.struct(*[v.alias(k) for k, v in zip(fields, (F.lit(1.0), F.lit(1), F.lit(1), F.concat(F.lit("SPDX-License-Identifier: "), x), x), strict=True)]))
    matched = matched.select("row", "doc_id", F.explode(F.concat(F.transform(kept, lambda m: F.struct(*[m[k].alias(k) for k in fields])), lines)).alias("m"))
    best = matched.groupBy("row", "doc_id", F.col("m.license").alias("license")).agg(F.max("m").alias("best"))
    return best.select("doc_id", "license", "best.notice", "best.n_shared", "best.n_shingles", "best.containment")
