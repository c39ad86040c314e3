"""Left lookups of a large table into a dimension that no single key can hold up.

Transaction feeds are dominated by a few keys (a biller wallet or client can
carry a large share of all rows) and by NULL keys. A plain shuffle join sends
every row of one key to one task:

* a row whose key is NULL can match nothing. ``left_lookup`` joins it by a hash
  of the row, which spreads such rows over all partitions;
* the rows of a key that fills a partition far beyond the others are split over
  several tasks by adaptive execution (``spark.sql.adaptive.skewJoin.enabled``),
  by the sizes that the shuffle itself measures.

The result equals ``big.join(dim, cond, "left")`` row for row, as one join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Range of the hashes that rows without a key are joined by.
NULL_SPREAD = 2**30

# So many keys fit into the memory of every task: about 100 bytes each.
FEW_KEYS = 1_000_000

# So many words of 64 bits mark the hashes of any number of keys.
MARK_WORDS = 2**20

SALT = "_salt"
DIM_SALT = "_dim_salt"


def row_salt(cols: list[str], buckets: int) -> Column:
    """A deterministic salt in ``[0, buckets)`` from a hash of the given row columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def zero_salt(*keys: str) -> Column:
    """The salt 0 as a function of the keys.

    A literal 0 would be folded into a filter, and the join would then shuffle
    by the keys alone, with all NULL keys in one task.
    """
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1)).cast("int")


def left_lookup(
    big: DataFrame,
    dim: DataFrame,
    on: list[tuple[str, str]],
    extra: Column | None = None,
    *,
    fixed_size: bool = False,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Left join ``big`` to ``dim`` on ``big[b] == dim[d]`` for each pair in ``on``, plus ``extra``.

    Column names of ``dim`` must not clash with those of ``big``.
    ``fixed_size`` marks a dimension that every task can hold, because it does not
    grow with the data (a calendar, a rate card) or because its counted rows are few;
    it is broadcast. Otherwise NULL keys are salted.
    ``salt_by`` names the big-side columns hashed into the salt (default: all of
    them).
    """
    cond = reduce(lambda a, b: a & b, [F.col(b) == F.col(d) for b, d in on])
    if extra is not None:
        cond = cond & extra
    if fixed_size:
        return big.join(F.broadcast(dim), cond, "left")

    big_keys = [b for b, _ in on]
    dim_keys = [d for _, d in on]
    salt_by = salt_by or big.columns
    key_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in big_keys])

    big = big.withColumn(SALT, F.when(key_null, F.lit(1) + row_salt(salt_by, NULL_SPREAD)).otherwise(F.lit(0)))
    dim = dim.withColumn(DIM_SALT, zero_salt(*dim_keys))
    return big.join(dim, cond & (F.col(SALT) == F.col(DIM_SALT)), "left").drop(SALT, DIM_SALT)


def fits_every_task(dim: DataFrame) -> bool:
    """Whether the counted rows of a dimension are so few that each task can hold them."""
    return dim.count() <= FEW_KEYS


def key_marks(keys: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """A small frame that marks the hashes of ``keys``, and the condition that ``column`` may be among them.

    Every key meets the condition, and so do a few others: one in ten with seven
    million keys. However many keys there are, the marks are at most
    ``MARK_WORDS`` rows of 64 bits, which every task can hold.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(64 * MARK_WORDS))

    def word(name: str) -> Column:
        return F.shiftright(place(name), 6)

    def bit(name: str) -> Column:
        return F.pmod(place(name), F.lit(64)).cast("int")

    marks = keys.groupBy(word("_wanted").alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit("_wanted"))).alias("_bits"))
    return F.broadcast(marks), (word(column) == F.col("_word")) & (F.getbit("_bits", bit(column)) == 1)


def having(rows: DataFrame, column: str, keys: DataFrame, exact: bool = True) -> DataFrame:
    """The rows whose ``column`` is among ``keys``, a frame of one column.

    Keys are counted first. Up to ``FEW_KEYS`` go to every task, so that
    ``rows``, which may be a whole history, are filtered where they are read.
    Of more keys every task gets the marks, and only rows that meet these are
    shuffled. Without ``exact`` they are the result: a later join drops the
    few others anyway.
    """
    keys = keys.toDF("_wanted").where(F.col("_wanted").isNotNull()).distinct()
    wanted = F.col(column) == F.col("_wanted")
    if keys.count() <= FEW_KEYS:
        return rows.join(F.broadcast(keys), wanted, "left_semi")
    near = rows.join(*key_marks(keys, column), "left_semi")
    return near.join(keys, wanted, "left_semi") if exact else near


def lacking(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows whose ``column`` is NULL or not among ``keys``, in two parts.

    Those of the first part stay where they are read. The second part, which is
    only there with more than ``FEW_KEYS`` keys, was shuffled: rows that meet
    the marks of the keys, but have none of them.
    """
    keys = keys.toDF("_wanted").where(F.col("_wanted").isNotNull()).distinct()
    wanted = F.col(column) == F.col("_wanted")
    if keys.count() <= FEW_KEYS:
        return rows.join(F.broadcast(keys), wanted, "left_anti"), None
    marks = key_marks(keys, column)
    return rows.join(*marks, "left_anti"), rows.join(*marks, "left_semi").join(keys, wanted, "left_anti")
