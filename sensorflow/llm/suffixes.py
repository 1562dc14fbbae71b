"""Removing byte strings that an earlier document already holds, by sorting suffixes.

Suffixes are sorted by a merge sort that never walks along two texts: prefix
polynomial hashes and a binary search over lengths find the common extension
of two suffixes in a logarithmic number of steps. Neighbours that agree over
the full length are compared byte by byte once, so a hash collision cannot
join them.

Not every suffix of a corpus can be moved to one place. Each window of
``width`` bytes is therefore filed under its anchor, the substring of
``ANCHOR_BYTES`` bytes with the least hash within the window. Equal windows
have equal anchors, so only passages around anchors that occur in more than
one document are gathered and sorted. Where an anchor stands in very many
different passages, each window is filed under all of its bytes instead, so
that no place gathers every context of a common line.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm import blocks as B
from sensorflow.llm.rolling import BYTE_VALUES, Texts, mix, prefix_hashes, span_hashes, window_hashes

WIDTH = 50
ANCHOR_BYTES = 24
# Passages around one anchor that may be sorted together: about 150 MB of numpy arrays.
CROWD = 30_000
U64 = np.uint64


class SuffixOrder:
    """Suffixes of ``data`` sorted within groups, each over its first ``limits`` bytes.

    Suffixes of one group share one limit. ``order`` lists them group by group;
    ``opens`` marks those that differ from the one before.
    """

    def __init__(self, data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, limits: np.ndarray, groups: np.ndarray):
        self.data, self.prefix, self.starts, self.limits = data, prefix, starts, limits
        self.order = np.argsort(groups, kind="stable")
        ranked = groups[self.order]
        first = np.ones(len(ranked), bool)
        first[1:] = ranked[1:] != ranked[:-1]
        opens = np.flatnonzero(first)
        sizes = np.diff(opens, append=len(ranked))
        local = np.arange(len(ranked)) - np.repeat(opens, sizes)
        run = 1
        while run < sizes.max(initial=0):
            self._merge(local, run)
            run *= 2
        same = ~first
        at = np.flatnonzero(same)
        same[at] = self._equal(self.order[at - 1], self.order[at])
        self.opens = ~same

    def _merge(self, local: np.ndarray, run: int) -> None:
        """Merge neighbouring sorted runs: place each suffix of a right run, then fill in the left ones."""
        right = np.flatnonzero((local // run) & 1)
        left = right - local[right] % run - run
        lo, hi = np.zeros(len(right), np.int64), np.full(len(right), run)
        item = self.order[right]
        open_ = np.arange(len(right))
        while len(open_):
            mid = (lo[open_] + hi[open_]) // 2
            before = self._at_most(self.order[left[open_] + mid], item[open_])
            lo[open_] = np.where(before, mid + 1, lo[open_])
            hi[open_] = np.where(before, hi[open_], mid)
            open_ = open_[lo[open_] < hi[open_]]
        place = right - run + lo
        free = np.ones(len(local), bool)
        free[place] = False
        stays = np.ones(len(local), bool)
        stays[right] = False
        merged = np.empty_like(self.order)
        merged[place], merged[free] = item, self.order[stays]
        self.order = merged

    def _agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        return span_hashes(self.prefix, a, a + length) == span_hashes(self.prefix, b, b + length)

    def _at_most(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether suffix x sorts before y or equals it."""
        a, b, limit = self.starts[x], self.starts[y], self.limits[x]
        out = self._agree(a, b, limit)
        rest = np.flatnonzero(~out)
        a, b = a[rest], b[rest]
        lo, hi = np.zeros(len(rest), np.int64), limit[rest] - 1  # the common extension lies between
        while (lo < hi).any():
            mid = (lo + hi + 1) // 2
            agree = self._agree(a, b, mid)
            lo, hi = np.where(agree, mid, lo), np.where(agree, hi, mid - 1)
        out[rest] = self.data[a + lo] < self.data[b + lo]
        return out

    def _equal(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether neighbours agree over the whole limit, byte by byte."""
        out = self._agree(self.starts[x], self.starts[y], self.limits[x])
        at = np.flatnonzero(out)
        steps = np.arange(self.limits.max(initial=0))
        last = len(self.data) - 1
        for part in np.array_split(at, len(at) // 20_000 + 1):
            a, b = (np.minimum(self.starts[z[part]][:, None] + steps, last) for z in (x, y))
            beyond = steps >= self.limits[x[part]][:, None]
            out[part] = ((self.data[a] == self.data[b]) | beyond).all(axis=1)
        return out


class _Passages:
    """A block's windows in passages: runs of window starts that share an anchor."""

    def __init__(self, texts: Texts, width: int, gram: int):
        data, reach = texts.data, width - gram + 1
        self.prefix = prefix_hashes(BYTE_VALUES[data])
        bits = U64(max(1, len(data).bit_length()))
        least = window_hashes(self.prefix, gram) >> bits << bits  # high bits are mixed enough to choose by
        least |= np.arange(len(least), dtype=U64)  # equal hashes: the leftmost counts
        span = 1
        while span < reach:
            step = min(span, reach - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least & ((U64(1) << bits) - U64(1))).astype(np.int64)
        across = (texts.ends[:, None] - np.arange(width)).ravel()
        across = across[(across >= np.repeat(texts.starts, width)) & (across < len(anchor))]
        anchor[across] = -1
        cuts = np.flatnonzero(np.diff(anchor, prepend=-2, append=-2))
        first, last = cuts[:-1], cuts[1:] - 1
        inside = anchor[first] >= 0
        self.first, self.last = first[inside], last[inside]
        self.anchor = anchor[self.first]
        self.hashes = mix(span_hashes(self.prefix, self.anchor, self.anchor + gram))
        self.doc = np.searchsorted(texts.ends, self.first)

        self.width = width

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("first", "last", "anchor", "hashes", "doc"):
            setattr(self, name, getattr(self, name)[chosen])

    def split(self, chosen: np.ndarray) -> np.ndarray:
        """Make each window of the chosen passages a passage of its own; returns which ones those are."""
        n = np.where(chosen, self.last - self.first + 1, 1)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        self.keep(np.repeat(np.arange(len(n)), n))
        single = np.repeat(chosen, n)
        self.first = self.first + step
        self.last = np.where(single, self.first, self.last)
        return single

    def forms(self) -> np.ndarray:
        """A hash of each passage's bytes and of its anchor's place in them."""
        whole = mix(span_hashes(self.prefix, self.first, self.last + self.width))
        return whole ^ mix(self.hashes + (self.anchor - self.first).astype(U64))


def _anchors(table: pa.Table, width: int, gram: int, buckets: int):
    """A block with its passages and the distinct anchor hashes it sends."""
    table, ids, texts = B.open_block(table)
    p = _Passages(texts, width, gram)
    first, rank = B.distinct(p.hashes)
    return table, ids, texts, p, first, rank, B.buckets_of(p.hashes[first], buckets)


def _send_anchors(width: int, gram: int, buckets: int):
    def send(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        *_, p, first, rank, bucket = _anchors(table, width, gram, buckets)
        hashes, cut = p.hashes[first], list(B.slices(bucket))
        different, _ = B.distinct(p.forms())
        forms = np.bincount(rank[different], minlength=len(first)).astype(np.uint32)
        return pa.table(
            {
                "bucket": pa.array([b for b, _ in cut], pa.int32()),
                "block": pa.array([block] * len(cut), pa.int32()),
                "hashes": pa.array([hashes[s].tobytes() for _, s in cut], pa.binary()),
                "forms": pa.array([forms[s].tobytes() for _, s in cut], pa.binary()),
            }
        )

    return send


def _answer_anchors(crowd: int):
    """For each anchor hash of a bucket: whether another block sent it too, and whether it has over ``crowd`` passages."""

    def answer(table: pa.Table) -> pa.Table:
        hashes, counts = B.joined(table["hashes"], U64)
        forms, _ = B.joined(table["forms"], np.uint32)
        _, rank = B.distinct(hashes)
        flags = np.column_stack([np.bincount(rank)[rank] > 1, np.bincount(rank, forms)[rank] > crowd])
        packed = pa.array(B.packed_bits(flags.ravel(), 2 * counts), pa.binary())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "flags": packed})

    return answer


class _Shared:
    """A block's passages with anchors that several documents hold, each distinct passage once."""

    def __init__(self, table: pa.Table, answers: pa.Table, width: int, gram: int, buckets: int, passage_buckets: int):
        self.table, self.ids, self.texts, p, first, rank, bucket = _anchors(table, width, gram, buckets)
        flags = B.unpacked(answers, {b: 2 * (s.stop - s.start) for b, s in B.slices(bucket)})
        elsewhere, crowded = flags.reshape(-1, 2).T
        least, most = self.ids[p.doc[first]], np.full(len(first), B.NO_ID)
        np.maximum.at(most, rank, self.ids[p.doc])
        shared = (elsewhere | (least != most))[rank]
        p.keep(shared)
        single = p.split(crowded[rank][shared])
        self.p = p
        form = p.forms()
        first, self.rank = B.distinct(form)
        bucket = B.buckets_of(np.where(single, form, p.hashes)[first], passage_buckets)
        self.sent = np.lexsort((p.doc[first], bucket))
        self.at = first[self.sent]
        self.first_id = self.ids[p.doc[first]]
        self.bucket = bucket[self.sent]


def _send_passages(width: int, gram: int, buckets: int, passage_buckets: int):
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = table["block"][0].as_py() if len(table) else None
        s = _Shared(table, answers, width, gram, buckets, passage_buckets)
        p, data, rows = s.p, s.texts.data, []
        for bucket, part in B.slices(s.bucket):
            at = s.at[part]
            lengths = p.last[at] + width - p.first[at]
            offsets = np.cumsum(lengths) - lengths
            index = np.repeat(p.first[at] - offsets, lengths) + np.arange(lengths.sum())
            rows.append(
                {
                    "bucket": bucket,
                    "block": block,
                    "bytes": data[index].tobytes(),
                    "lengths": lengths.astype(np.uint16).tobytes(),
                    "anchors": (p.anchor[at] - p.first[at]).astype(np.uint16).tobytes(),
                    "ids": s.ids[p.doc[at]].tobytes(),
                }
            )
        return pa.Table.from_pylist(rows, PASSAGE_SCHEMA)

    return send


PASSAGE_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("block", pa.int32())] + [(n, pa.binary()) for n in ("bytes", "lengths", "anchors", "ids")]
)


def _sort_passages(width: int, gram: int):
    """For each passage of a bucket: which of its windows a document with a smaller id holds."""

    def sort(table: pa.Table) -> pa.Table:
        data, _ = B.joined(table["bytes"], np.uint8)
        lengths, counts = B.joined(table["lengths"], np.uint16)
        lengths = lengths.astype(np.int64)
        offset = B.joined(table["anchors"], np.uint16)[0].astype(np.int64)
        ids, _ = B.joined(table["ids"], np.int64)
        starts = np.cumsum(lengths) - lengths
        prefix = prefix_hashes(BYTE_VALUES[data])
        anchor = mix(span_hashes(prefix, starts + offset, starts + offset + gram))
        # Whole passages first: equal neighbours are one form, which counts under its smallest id.
        key = mix(anchor + (offset * 65536 + lengths).astype(U64))
        whole = SuffixOrder(data, prefix, starts, lengths, key)
        heads = np.flatnonzero(whole.opens)
        form = np.empty(len(starts), np.int64)
        form[whole.order] = np.cumsum(whole.opens) - 1
        chosen, least = whole.order[heads], np.minimum.reduceat(ids[whole.order], heads)
        # Then, where an anchor has several forms, every window of each form, unless all are single windows.
        _, rank = B.distinct(anchor[chosen])
        longer = np.bincount(rank, lengths[chosen] > width) > 0
        several = np.flatnonzero((np.bincount(rank) > 1)[rank] & longer[rank])
        windows = np.zeros(len(chosen), np.int64)
        windows[several] = lengths[chosen[several]] - width + 1
        base = np.cumsum(windows) - windows
        owner = np.repeat(np.arange(len(chosen)), windows)
        step = np.arange(len(owner)) - base[owner]
        source = chosen[owner]
        earliest = np.empty(len(owner), np.int64)
        if len(owner):
            key = mix(anchor[source] + (offset[source] - step + width).astype(U64))
            single = SuffixOrder(data, prefix, starts[source] + step, np.full(len(owner), width), key)
            heads = np.flatnonzero(single.opens)
            low = np.minimum.reduceat(least[owner][single.order], heads)
            earliest[single.order] = low[np.cumsum(single.opens) - 1]
        masks = np.where(ids > least[form], ~U64(0), U64(0))
        mixed = np.flatnonzero((windows[form] > 0) & (ids == least[form]))
        n = windows[form[mixed]]
        if len(mixed):
            opens = np.cumsum(n) - n
            step = np.arange(n.sum()) - np.repeat(opens, n)
            found = earliest[np.repeat(base[form[mixed]], n) + step] < np.repeat(ids[mixed], n)
            masks[mixed] = np.bitwise_or.reduceat(found.astype(U64) << step.astype(U64), opens)
        parts = np.split(masks, np.cumsum(counts)[:-1])
        return pa.table(
            {"block": table["block"], "bucket": table["bucket"], "flags": pa.array([x.tobytes() for x in parts], pa.binary())}
        )

    return sort


def _remove(width: int, gram: int, buckets: int, passage_buckets: int, keep_text: bool):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        of_passages = answers["of_passages"].to_numpy()
        s = _Shared(table, answers.filter(pa.array(~of_passages)), width, gram, buckets, passage_buckets)
        got = answers.filter(pa.array(of_passages))
        by_bucket = dict(zip(got["bucket"].to_pylist(), got["flags"].to_pylist(), strict=True))
        masks = np.zeros(len(s.sent), U64)
        masks[s.sent] = np.frombuffer(b"".join(by_bucket[b] for b, _ in B.slices(s.bucket)), U64)
        p, texts = s.p, s.texts
        mask = np.where(s.ids[p.doc] > s.first_id[s.rank], ~U64(0), masks[s.rank])
        hit = np.flatnonzero(mask)
        p.keep(hit)
        windows = p.last - p.first + 1
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        found = (np.repeat(mask[hit], windows) >> step.astype(U64) & U64(1)).astype(bool)
        begin = (np.repeat(p.first, windows) + step)[found]
        change = np.zeros(len(texts.data) + 1, np.int32)
        change[begin] += 1
        change[begin + width] -= 1
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        before = np.concatenate(([0], np.cumsum(gone)))
        edges = np.flatnonzero(np.diff(gone.view(np.int8), prepend=np.int8(0)) == 1)
        spans = np.searchsorted(edges, texts.ends) - np.searchsorted(edges, texts.starts)
        kept = texts.data[~gone].tobytes()
        starts, ends = texts.starts - before[texts.starts], texts.ends - before[texts.ends]
        left = [kept[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        columns = {
            "doc_id": s.table["doc_id"],
            "n_bytes": pa.array(texts.lengths, pa.int64()),
            "n_removed": pa.array(before[texts.ends] - before[texts.starts], pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()),
        }
        if keep_text:  # a cut may leave part of a character, which no text can hold
            columns["kept_text"] = pa.array([x.decode("utf-8", "ignore") for x in left], pa.string())
        return pa.table(columns)

    return remove


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = WIDTH,
    gram: int = ANCHOR_BYTES,
    keep_text: bool = False,
    block_bytes: int = B.BLOCK_BYTES,
    bucket_bytes: int = B.BUCKET_BYTES,
    crowd: int = CROWD,
) -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Strings
    are judged on the UTF-8 bytes of the input, not on what is left, and never
    cross documents. Returns one row per input row: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 of the remaining bytes, and with
    ``keep_text`` those bytes as ``kept_text``, without characters cut in part.

    A null text counts as empty; texts shorter than ``width`` stay whole. A null
    id ranks before every other; rows that share an id do not remove from each
    other. An empty table gives an empty result. ``gram`` is the length of the
    anchors under which windows are filed, ``crowd`` the number of passages around
    one anchor from which they are filed singly; neither changes the result.
    """
    if not 0 < gram <= width <= gram + 63:
        raise ValueError("an anchor is at most as long as a window and at most 63 bytes shorter")
    keyed, size = B.text_blocks(docs, block_bytes)
    few, many = B.bucket_count(size, bucket_bytes), B.bucket_count(size, bucket_bytes // 3)
    answer = "block int, bucket int, flags binary"
    by_block = keyed.groupBy("block")
    anchors = by_block.applyInArrow(_send_anchors(width, gram, few), "bucket int, block int, hashes binary, forms binary")
    shared = anchors.groupBy("bucket").applyInArrow(_answer_anchors(crowd), answer)
    passages = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        _send_passages(width, gram, few, many),
        "bucket int, block int, bytes binary, lengths binary, anchors binary, ids binary",
    )
    sorted_ = passages.groupBy("bucket").applyInArrow(_sort_passages(width, gram), answer)
    answers = shared.withColumn("of_passages", F.lit(False)).union(sorted_.withColumn("of_passages", F.lit(True)))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _remove(width, gram, few, many, keep_text), schema + (", kept_text string" if keep_text else "")
    )
