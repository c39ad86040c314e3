"""Word shingles by SQL functions alone, for operators that run inside Spark's engine throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import SHINGLE

#: What separates words: white space, or also everything else that is no letter or digit.
SPACE, PUNCTUATION = r"[\x20\x09-\x0D]+", r"[^\p{L}\p{N}]+"
#: A table of at most so many rows may be broadcast.
MOST_BROADCAST_ROWS = 200_000


def with_shingles(df: DataFrame, text: str, name: str, separator: str = SPACE) -> DataFrame:
    """Adds an array with the hash of every run of five lower-cased words of ``text``, in order.

    One to four words are a single run; without words, or for NULL, the array is empty.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), separator, " ")), " ")
    df = df.withColumn("_words", F.when(F.coalesce(F.col(text), F.lit("")).rlike(f"^({separator})?$"), F.array().cast("array<string>")).otherwise(words))
    size = F.size("_words")
    runs = F.transform(F.sequence(F.lit(1), size - SHINGLE + 1), lambda i: F.xxhash64(*[F.element_at("_words", i + k) for k in range(SHINGLE)]))
    whole = F.when(size > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<long>"))
    return df.withColumn(name, F.when(size >= SHINGLE, runs).otherwise(whole)).drop("_words")


def small_side(df: DataFrame) -> DataFrame:
    """Marks a table for broadcast if its counted rows are few; otherwise both sides are shuffled."""
    return F.broadcast(df) if df.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS else df

