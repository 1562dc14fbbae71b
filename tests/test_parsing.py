"""Payload grammars, byte decoding and message formatting."""

from __future__ import annotations

import math
import re
import random
import struct

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.formatting import format_java_double, window_key_bytes, with_java_double_text
from sensorflow.functions.parsing import decode_utf8, double_payload, int_payload

# (payload, integer reading or None, decimal reading or None)
PAYLOADS = [
    ("700", 700, 700.0),
    ("+700", 700, 700.0),
    ("0700", 700, 700.0),
    ("-5", -5, -5.0),
    (" 700", None, 700.0),
    ("700 ", None, 700.0),
    ("700\n", None, 700.0),
    ("700.0", None, 700.0),
    ("7e2", None, 700.0),
    ("2147483647", 2147483647, 2147483647.0),
    ("-2147483648", -2147483648, -2147483648.0),
    ("2147483648", None, 2147483648.0),
    ("21.5d", None, 21.5),
    ("21.5f", None, 21.5),
    ("0x1p3", None, 8.0),
    ("0x1.5p4", None, 21.0),
    ("NaN", None, float("nan")),
    ("-NaN", None, float("nan")),
    ("Infinity", None, float("inf")),
    ("-Infinity", None, float("-inf")),
    ("1e400", None, float("inf")),
    ("nan", None, None),
    ("inf", None, None),
    ("infinity", None, None),
    ("INFINITY", None, None),
    ("1_000", None, None),
    (None, None, None),
    ("", None, None),
    ("abc", None, None),
    ("21,5", None, None),
    ("21.37C", None, None),
    ("７００", None, None),  # full-width digits
    ("612 ppm", None, None),
    (".5", None, 0.5),
    ("5.", None, 5.0),
]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_payload_grammars(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "value string")
    got = df.select("value", int_payload("value").alias("i"), double_payload("value").alias("d")).collect()
    for (payload, want_i, want_d), row in zip(PAYLOADS, got):
        assert row.value == payload
        assert _same(row.i, want_i), (payload, row.i, want_i)
        assert _same(row.d, want_d), (payload, row.d, want_d)


def test_decode_matches_unicode_substitution(spark):
    samples = [bytes.fromhex(h) for h in ["61FF", "EDA080", "E282", "C080", "F4908080", "EFBBBF00", "E282AC", "F09F9880"]]
    samples += [b"", None, "plain ascii".encode()]
    df = spark.createDataFrame([(b,) for b in samples], "raw binary")
    got = [r.s for r in df.select(decode_utf8("raw").alias("s")).collect()]
    want = [None if b is None else b.decode("utf-8", "replace") for b in samples]
    assert got == want
    assert got[0] == "a�"


def test_valid_utf8_round_trips(spark):
    text = ["s1", "bld07-fl12-rm204-temp", "﻿key\x00", "café \U0001f600"]
    df = spark.createDataFrame([(t.encode(),) for t in text], "raw binary")
    back = df.select(F.encode(decode_utf8("raw"), "UTF-8").alias("b")).collect()
    assert [bytes(r.b) for r in back] == [t.encode() for t in text]


@pytest.mark.parametrize(
    "x, text",
    [
        (21.0, "21.0"),
        (29.5, "29.5"),
        (1e7, "1.0E7"),
        (9.99e-4, "9.99E-4"),
        (0.001, "0.001"),
        (1e23, "1.0E23"),
        (100.0 / 3, "33.333333333333336"),
        (-21.5, "-21.5"),
        (0.0, "0.0"),
        (-0.0, "-0.0"),
        (float("nan"), "NaN"),
        (float("inf"), "Infinity"),
        (float("-inf"), "-Infinity"),
        (123456.789, "123456.789"),
    ],
)
def test_format_java_double(x, text):
    assert format_java_double(x) == text


def test_jvm_payload_text_matches_reference_formatter(spark):
    rng = random.Random(11)
    values = [rng.uniform(-40, 40) for _ in range(500)]
    values += [struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0] for _ in range(500)]
    values += [1e23, 5e-324, 1.7976931348623157e308, 9999999.999999998, 1e-5, float("nan"), -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = with_java_double_text(df, "x", "s").collect()
    bad = [(r.x, r.s) for r in rows if r.s != format_java_double(r.x)]
    assert not bad


def test_window_key_layout(spark):
    df = spark.createDataFrame([("s1",)], "key string").select(
        window_key_bytes(
            F.col("key"),
            F.lit("2024-01-01 00:00:00").cast("timestamp"),
            F.lit("2024-01-01 00:05:00").cast("timestamp"),
        ).alias("k")
    )
    assert bytes(df.first().k).hex().upper() == "7331" + "0000018CC25687E0" + "0000018CC251F400"


# The JVM grammars, stated independently for the check below.
_WS = r"[\x00-\x20]*"
_DEC = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
_JAVA_DOUBLE = re.compile(rf"{_WS}([+-]?)(NaN|Infinity|{_DEC}|{_HEX}){_WS}", re.S)
_JAVA_INT = re.compile(r"[+-]?[0-9]+")


def _java_double(text):
    if text is None:
        return None
    m = _JAVA_DOUBLE.fullmatch(text)
    if not m:
        return None
    sign, body = m.group(1), m.group(2)
    if body == "NaN":
        return float("nan")
    if body == "Infinity":
        return float("-inf") if sign == "-" else float("inf")
    if body[-1] in "fFdD":
        body = body[:-1]
    value = float.fromhex(body) if body.lower().startswith("0x") else float(body)
    return -value if sign == "-" else value


def _java_int(text):
    if text is None or not _JAVA_INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def test_generated_payloads_follow_the_jvm_grammars(spark):
    rng = random.Random(2024)
    alphabet = "0123456789" * 3 + ".eE+-xXpPdDfFaAbB NaNInfinity\n\t\x00_,"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    pieces = ["", "+", "-", " ", "\n", "0x", "1", "12", ".", "5", "e", "E-", "p3", "d", "f", "NaN", "Infinity", "inf"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(3000)]
    texts += ["2147483647", "2147483648", "-2147483648", "-2147483649", "0x1.fffffffffffffp1023", "1e-400", "4.9e-324"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    rows = df.select("value", int_payload("value").alias("i"), double_payload("value").alias("d")).collect()
    for r in rows:
        assert _same(r.i, _java_int(r.value)), repr(r.value)
        assert _same(r.d, _java_double(r.value)), repr(r.value)
    assert sum(r.d is not None for r in rows) > 500
    assert sum(r.i is not None for r in rows) > 200


def test_window_labels_ignore_the_session_time_zone(spark):
    from sensorflow.functions.formatting import wall_clock_text

    instants = ["2026-03-02 00:00:00", "2026-03-02 23:59:59", "2026-11-01 05:30:00", "1999-12-31 23:00:30"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame([(t,) for t in instants], "t string").select(F.col("t").cast("timestamp").alias("ts"))
        micros = [r.u for r in df.select(F.unix_micros("ts").alias("u")).collect()]
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.s for r in spark.createDataFrame([(m,) for m in micros], "u long")
                   .select(wall_clock_text(F.timestamp_micros("u")).alias("s")).collect()]
            assert got == instants, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
