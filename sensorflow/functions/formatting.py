"""Formatting of published messages: payload text, binary window keys, labels."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Magnitudes rendered without an exponent, as the JVM's Double.toString does.
PLAIN_LOW = 1e-3
PLAIN_HIGH = 1e7
LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Significant digits that always identify a double.
MAX_DIGITS = 17


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_java_double(x: float | None) -> str | None:
    """Render a double the way the published payload shows it.

    Shortest decimal that reads back to the same double, at least one
    fractional digit, exponent form (``1.0E7``, ``9.99E-4``) outside
    [1e-3, 1e7), and ``NaN`` / ``Infinity`` / ``-Infinity``.
    """
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    if x == 0.0:
        return sign + "0.0"
    # repr gives the shortest round-tripping digits.
    _, digit_tuple, exp = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, digit_tuple)).rstrip("0") or "0"
    # Scientific exponent of the first significant digit.
    sci = len(digit_tuple) - 1 + exp
    if PLAIN_LOW <= abs(x) < PLAIN_HIGH:
        if sci >= 0:
            whole = digits[: sci + 1].ljust(sci + 1, "0")
            frac = digits[sci + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-sci - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{sci}"


def with_java_double_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``, the payload text of the double column ``value``.

    Same text as ``format_java_double``. The JVM's ``Double.toString`` is
    not always shortest on current LTS releases, so the digits are found
    directly: the first ``%.{p}e`` rendering that reads back to the same
    double is the shortest one. Built-in expressions only, in two
    projections (the search, then the layout) so each stays small enough for
    whole-stage codegen. It runs on result rows, never on raw records.
    """
    x = F.col(value)
    mag = F.abs(x)
    renders = [F.format_string(f"%.{p}e", mag) for p in range(MAX_DIGITS)]
    exact = [F.when(r.try_cast("double") == mag, r) for r in renders]
    # Most averages need all digits, so one look at a long rendering spares them the short ones.
    df = df.withColumn("_sci", F.when(exact[14].isNull(), F.coalesce(*exact[15:])).otherwise(F.coalesce(*exact[:15])))
    sci = F.col("_sci")
    mantissa = F.substring_index(sci, "e", 1)
    exp = F.substring_index(sci, "e", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    df = df.withColumn("_exp", exp).withColumn("_digits", digits)
    exp, digits = F.col("_exp"), F.col("_digits")
    one = F.lit(1)
    whole = F.rpad(F.substr(digits, one, exp + 1), exp + 1, F.lit("0"))
    frac = F.substr(digits, exp + 2, F.lit(MAX_DIGITS))
    plain = F.when(
        exp >= 0,
        F.concat(whole, F.lit("."), F.when(frac == "", "0").otherwise(frac)),
    ).otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
    tail = F.substr(digits, F.lit(2), F.lit(MAX_DIGITS))
    scientific = F.concat(
        F.substr(digits, one, one),
        F.lit("."),
        F.when(tail == "", "0").otherwise(tail),
        F.lit("E"),
        exp.cast("string"),
    )
    body = F.when((mag >= PLAIN_LOW) & (mag < PLAIN_HIGH), plain).otherwise(scientific)
    sign = F.when(x < 0, "-").otherwise("")
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), "NaN")
        .when(x == float("inf"), "Infinity")
        .when(x == float("-inf"), "-Infinity")
        .when(x == 0, x.cast("string"))
        .otherwise(F.concat(sign, body))
    )
    return df.withColumn(out, text).drop("_sci", "_exp", "_digits")


def _be64(millis: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a BIGINT."""
    return F.unhex(F.lpad(F.hex(millis), 16, "0"))


def window_key_bytes(key: Column | str, start: Column | str, end: Column | str) -> Column:
    """Binary message key of a windowed result.

    UTF-8 bytes of the key, then the window end, then the window start, each
    as 8-byte big-endian epoch milliseconds (the session-window key layout).
    """
    return F.concat(
        F.encode(_col(key), "UTF-8"),
        _be64(F.unix_millis(_col(end))),
        _be64(F.unix_millis(_col(start))),
    )


def wall_clock_text(ts: Column | str, time_zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an instant in ``time_zone``.

    For UTC the text is built from epoch seconds (a date from the day number
    plus the zero-padded time of day), so it never depends on the session time
    zone or on daylight-saving overlaps. Other zones go through
    ``from_utc_timestamp``.
    """
    t = _col(ts)
    if time_zone.upper() in ("UTC", "Z", "+00:00"):
        secs = F.unix_seconds(t)
        day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
        sod = F.pmod(secs, F.lit(86400))
        return F.format_string(
            "%s %02d:%02d:%02d",
            F.date_format(day, "yyyy-MM-dd"),
            (sod / 3600).cast("int"),
            (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
            F.pmod(sod, F.lit(60)).cast("int"),
        )
    utc_wall = F.to_utc_timestamp(t, F.current_timezone())
    return F.date_format(F.from_utc_timestamp(utc_wall, F.lit(time_zone)), LABEL_PATTERN)
