"""Column expressions: payload parsing, byte decoding and message formatting."""

from sensorflow.functions.formatting import with_java_double_text, wall_clock_text, window_key_bytes
from sensorflow.functions.parsing import (
    decode_utf8,
    double_payload,
    int_payload,
    is_double_payload,
    is_int_payload,
)

__all__ = [
    "decode_utf8",
    "double_payload",
    "int_payload",
    "is_double_payload",
    "is_int_payload",
    "with_java_double_text",
    "wall_clock_text",
    "window_key_bytes",
]
