"""Payload parsing with the JVM consumer's rules, as built-in column expressions.

Integer payloads follow ``Integer.parseInt``: an optional sign and ASCII digits,
nothing else, within signed 32-bit range. Decimal payloads follow
``Double.parseDouble``: surrounding characters up to U+0020 are ignored, and a
decimal with optional exponent and ``f/F/d/D`` suffix, a hex float, or ``NaN``
/ ``Infinity`` in exact case (optionally signed) parse; overflow gives
infinity. Spark's own cast is that parser plus case-insensitive ``nan``,
``inf`` and ``infinity``, so the guard below removes exactly those extras.
Everything stays inside whole-stage codegen; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match (\A..\z, so a trailing newline does not pass) of an
# optionally signed run of ASCII digits.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Spark's cast accepts these case-insensitive spellings, the JVM parser does not.
LENIENT_SPECIALS = r"(?i)inf|nan"
# The only spellings of the special values the JVM parser accepts.
STRICT_SPECIALS = r"NaN|Infinity"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_payload(value: Column | str) -> Column:
    """True when the text is a valid 32-bit integer payload."""
    return int_payload(value).isNotNull()


def int_payload(value: Column | str) -> Column:
    """The payload as INT, or null when ``Integer.parseInt`` would reject it."""
    v = _col(value)
    return F.when(v.rlike(INT_PATTERN), v.try_cast("int"))


def is_double_payload(value: Column | str) -> Column:
    """True when the text is a valid decimal payload."""
    return double_payload(value).isNotNull()


def double_payload(value: Column | str) -> Column:
    """The payload as DOUBLE, or null when ``Double.parseDouble`` would reject it."""
    v = _col(value)
    guard = ~v.rlike(LENIENT_SPECIALS) | v.rlike(STRICT_SPECIALS)
    return F.when(guard, v.try_cast("double"))


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text as a Kafka string deserializer does.

    Each maximal invalid subpart becomes one U+FFFD; valid characters (byte
    order marks and NUL included) are kept; null stays null and empty bytes
    give the empty string.
    """
    return F.make_valid_utf8(_col(raw).cast("string"))


# Standard JSON only: Spark's readers also take single quotes and NaN by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_text_member(value: Column | str, name: str) -> Column:
    """Member ``name`` of a payload that is one JSON object, as text; else null.

    Spark's JSON parser ignores what follows the first complete value. The payload
    is therefore parsed inside an array and inside an object: text after it would
    have to go on correctly in both, which none does.
    """
    v = _col(value)
    listed = F.from_json(F.concat(F.lit("["), v, F.lit("]")), f"array<struct<{name}: string>>", STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"document":'), v, F.lit("}")), f"document struct<{name}: string>", STRICT_JSON)
    return F.when(listed.isNotNull(), nested["document"][name])


def door_payload(value: Column | str) -> Column:
    """``open`` or ``closed`` from plain text or a JSON object's member ``state``; else null."""
    v = _col(value)
    states = ["open", "closed"]
    member = json_text_member(v, "state")
    return F.when(v.isin(states), v).when(v.contains("{") & member.isin(states), member)
