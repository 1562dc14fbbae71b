"""Record cleaning: grouping keys, parsed readings and the quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import double_payload, int_payload


def default_key(df: DataFrame, key: str = "key", topic: str = "topic") -> DataFrame:
    """Replace a null key with the record's topic name; every other key is kept as is.

    The empty string stays its own key, and records whose key equals the topic
    name share a key with the null-key records.
    """
    return df.withColumn(key, F.coalesce(F.col(key), F.col(topic)))


def int_readings(df: DataFrame, value: str = "value", reading: str = "reading") -> DataFrame:
    """Records whose payload is a 32-bit integer, with the parsed ``reading``."""
    return df.withColumn(reading, int_payload(value)).where(F.col(reading).isNotNull())


def double_readings(df: DataFrame, value: str = "value", reading: str = "reading") -> DataFrame:
    """Records whose payload parses as a double, with the parsed ``reading``.

    ``NaN`` and infinities are readings like any other.
    """
    return df.withColumn(reading, double_payload(value)).where(F.col(reading).isNotNull())


def finite_readings(df: DataFrame, reading: str = "reading") -> DataFrame:
    """Readings without ``NaN`` and infinities."""
    return df.where(F.abs(F.col(reading)) < float("inf"))


def rejected_readings(df: DataFrame, rule: str, value: str = "value") -> DataFrame:
    """Records the ``rule`` (``"int"`` or ``"double"``) would silently drop.

    Together with the valid readings they partition the records.
    """
    parse = {"int": int_payload, "double": double_payload}[rule]
    return df.where(parse(value).isNull())
