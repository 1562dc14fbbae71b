"""Formatting conversations of any known layout as chat text with a loss mask.

Records arrive as JSON in many layouts. The set of a record's nested field paths
is hashed, and that fingerprint selects a declarative mapping from fields to
turns, so a layout is recognised by one lookup and a new one needs only a new
mapping. The chat template marks turns with control strings; the same strings
inside texts are escaped, and the escape can be undone exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

Turn = tuple[str, str]


@dataclass(frozen=True)
class ListLayout:
    """Turns in a list of objects, with one field for the role and one for the text."""

    turns: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        return frozenset({f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"})

    def read(self, record: dict[str, Any]) -> list[Turn]:
        names = dict(self.names)
        roles = ((t.get(self.role) or "", t.get(self.text) or "") for t in record[self.turns])
        return [(names.get(role, role), text) for role, text in roles]


@dataclass(frozen=True)
class FieldLayout:
    """One field for each turn, as (field, role) in order."""

    fields: tuple[tuple[str, str], ...]

    @property
    def paths(self) -> frozenset[str]:
        return frozenset(field for field, _ in self.fields)

    def read(self, record: dict[str, Any]) -> list[Turn]:
        return [(role, record[field] or "") for field, role in self.fields]


LAYOUTS = (
    ListLayout("messages", "role", "content"),
    ListLayout("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    FieldLayout((("prompt", "user"), ("completion", "assistant"))),
    FieldLayout((("instruction", "user"), ("output", "assistant"))),
    FieldLayout((("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def field_paths(value: Any, path: str = "") -> Iterator[str]:
    """The path of every leaf below ``value``; all elements of a list share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.blake2b("\n".join(sorted(set(paths))).encode(), digest_size=8).hexdigest()


def escape(text: str) -> str:
    """Break up every ``<|`` by a backslash; those that had backslashes get one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The chat text of ``turns`` and the spans, in characters, that a model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TURN_END, "\n"]
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns of a chat text."""
    found = re.findall(re.escape(TURN_START) + r"([^\n]*)\n(.*?)" + re.escape(TURN_END) + "\n", formatted, re.DOTALL)
    return [(_plain_role(role), unescape(text)) for role, text in found]


def format_chats(records: DataFrame, layouts: Sequence[ListLayout | FieldLayout] = LAYOUTS) -> DataFrame:
    """Format JSON records as chat text.

    ``records`` needs ``conv_id`` and ``record``; other columns are ignored.
    Returns conv_id, layout (the fingerprint of the record's field paths),
    formatted, and loss_spans (array of start and end in characters, one for
    each assistant text), one row per input row.

    ``formatted`` and ``loss_spans`` are null where no layout has the record's
    fingerprint, and all three where the record is null or no JSON object. Null
    roles and texts count as empty; a list without turns has a fingerprint of
    its own and is unknown.
    """
    known = {fingerprint(layout.paths): layout for layout in layouts}

    def one(record: str | None) -> tuple[str | None, str | None, list[tuple[int, int]] | None]:
        try:
            value = json.loads(record or "null")
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return None, None, None
        mark = fingerprint(field_paths(value))
        return mark, *(render(known[mark].read(value)) if mark in known else (None, None))

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, texts, spans = [], [], []
            for record in batch["record"].to_pylist():
                mark, text, learned = one(record)
                marks.append(mark)
                texts.append(text)
                spans.append(None if learned is None else [{"start": a, "end": b} for a, b in learned])
            columns = [batch["conv_id"], pa.array(marks, pa.string()), pa.array(texts, pa.string()), pa.array(spans, span)]
            yield pa.record_batch(columns, ["conv_id", "layout", "formatted", "loss_spans"])

    wanted = records.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("record").cast("string").alias("record"))
    return wanted.mapInArrow(
        run, "conv_id bigint, layout string, formatted string, loss_spans array<struct<start:int,end:int>>"
    )


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) of a table with one row per turn: conv_id, turn, role, text.

    Turns are ordered by ``turn``, ties by role and text, nulls first; null roles
    and texts count as empty.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def digest_chats(formatted: DataFrame) -> DataFrame:
    """What chat texts say, read back from them: one row of counts and digests for each.

    Takes the columns of ``format_chats``. Returns conv_id, n_turns,
    turns_sha256 (over each role and text, each followed by a newline),
    loss_chars and loss_sha256 (of the unescaped text under the loss mask) and
    formatted_chars. A null text has no turns.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans")), strict=True):
                text = text or ""
                turns = parse(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans or [])
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                rows.append((conv_id, len(turns), digests[0], len(learned), digests[1], len(text)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], DIGESTS)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
