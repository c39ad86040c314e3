"""Run clock, load stamp and surrogate row ids of the fact."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the fact's load stamp from UTC, fixed and without daylight saving.
LOAD_STAMP_OFFSET = timedelta(hours=3)

DEFAULT_RUN_TS = "2026-03-01 00:00:00"

EMPTY_MARK = "1900-01-01 00:00:00"


def parse_ts(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(str(value))


def ts_literal(value: str | datetime) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(parse_ts(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def load_stamp(run_ts: str | datetime) -> datetime:
    """The fact's loaddate for a run at ``run_ts`` (UTC): UTC wall clock plus three hours."""
    return parse_ts(run_ts) + LOAD_STAMP_OFFSET


def load_stamp_literal(run_ts: str | datetime) -> Column:
    return ts_literal(load_stamp(run_ts))


def new_run_id() -> str:
    """A fresh nonce for one run; it makes row ids differ between runs."""
    return uuid.uuid4().hex


def row_id(run_id: str, parts: list[Column]) -> Column:
    """32 lower-case hex characters: md5 over the run nonce and a NULL-safe encoding of ``parts``.

    Rows with distinct ``parts`` get distinct ids within a run; the nonce makes
    the ids of two runs disjoint. The value is a pure function of its inputs,
    so a retried task reproduces it.
    """
    encoded = F.to_json(F.struct(*[p.alias(f"c{i}") for i, p in enumerate(parts)]))
    return F.md5(F.concat(F.lit(run_id + "-"), encoded))


def row_digest(columns: list[str]) -> Column:
    """16 bytes that stand for the values of these columns: equal rows, and only those, have the same."""
    # Adding 0.0 turns -0.0 into 0.0, which a comparison of the rows takes for equal.
    texts = [(F.col(c) + F.lit(0.0) if c == "amount" else F.col(c)).cast("string") for c in columns]
    return F.unhex(F.md5(F.to_json(F.array(*texts))))
