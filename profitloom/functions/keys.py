"""Column expressions that derive lookup keys from transaction columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A clientId whose value is a number; within a text, the quotes around the name would be escaped.
CLIENT_NUMBER = r'(?<!\\)"clientId"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def client_ref(details: Column) -> Column:
    """Top-level ``clientId`` of the JSON client details, as text.

    A JSON string gives its content and a number its text as written. The field
    name is case-sensitive and nested fields do not count. A JSON null, a missing
    field, NULL or text that is not one valid JSON object give NULL.
    """
    value = F.from_json(details, "clientId string", STRICT_JSON)["clientId"]
    # The parser writes a number with a fraction or exponent anew (1e3 as 1000.0), so its own text is looked up.
    written = F.filter(F.regexp_extract_all(details, F.lit(CLIENT_NUMBER), 1), lambda n: n.cast("double") == value.try_cast("double"))
    own = F.when(value.rlike(r"^-?[0-9.]+(E-?[0-9]+)?$") & value.contains("."), F.get(written, F.size(written) - 1))
    return F.when(json_is_object(details), F.coalesce(own, value))


def json_is_object(details: Column) -> Column:
    """True when the text is one valid JSON object and nothing else (NULL for NULL text).

    The parser ignores what follows a value, so the text is read as the first of
    two array elements. The second one, its hash, is only found in its place if
    the text is a single value.
    """
    mark = F.xxhash64(details).cast("string")
    values = F.from_json(F.concat(F.lit("["), details, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON)
    single = (F.size(values) == 2) & (F.get(values, F.lit(1)) == mark)
    return F.when(details.isNotNull(), F.coalesce(details.rlike(r"^\s*\{") & single, F.lit(False)))


def minute_text(ts: Column) -> Column:
    """Wall-clock time truncated to the minute as ``HH:MM:00`` (24-hour clock, no zone shift)."""
    return F.format_string("%02d:%02d:00", F.hour(ts), F.minute(ts))


def calendar_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)
