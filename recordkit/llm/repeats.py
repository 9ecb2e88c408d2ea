"""Bring equal windows of all documents together, for operators that remove repeats.

A window is ``length`` consecutive units (bytes or words) of one text. Its key is
the smallest hash among the short runs of units in it, so equal windows have
equal keys wherever they stand, and neighbouring windows mostly share theirs: a
*span* is an unbroken row of windows with one key. Spans whose key occurs only
once, there and within themselves, hold no repeated window and are never moved. The others are dealt
out by key, and the operators compare whole windows in each group.

Two bit maps of fixed size (8 MB) tell the tasks which keys are repeated. With
more keys than bits they let more spans through, which costs time and never
changes a result. Each task merges equal spans before they are dealt out. A key with
more than ``CROWDED`` different spans belongs to a run that very many documents have
with different text around it. Its windows are counted whole: those that occur once
are left out, and the others get keys from runs of half a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.common import ROW, numbered, stored
from recordkit.llm.tokens import text_slices

# Text that is cut at once: arrays of numbers about it take some hundred times as much.
SLICE_BYTES = 1 << 18
LONGEST_SPAN = 4096
CROWDED = 20_000
BITS = 26
BASE = 0x9E3779B97F4A7C15


@dataclass
class Units:
    """Units of several texts in a row: a number for each and where each text begins."""

    values: np.ndarray
    bounds: np.ndarray
    content: Callable[[int, int], bytes]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    return tuple(np.multiply.accumulate(np.concatenate(
        [np.ones(1, np.uint64), np.full(n, b % (1 << 64), np.uint64)]))
        for b in (BASE, pow(BASE, -1, 1 << 64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class RunHashes:
    """Hashes of runs of units that don't depend on where the run stands."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(20, len(values).bit_length())
        self.powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * self.powers[:len(values)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return _mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64((1 << BITS) - 1)  # keys are smallest hashes: their leading bits are mostly 0
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _window_keys(hashes: RunHashes, length: int, gram: int) -> np.ndarray:
    return _smallest(hashes.all(gram), length - gram + 1)


def crowded_windows(units: Units, length: int, gram: int, crowded: np.ndarray) -> np.ndarray:
    """Hashes of whole windows, of those with a crowded key."""
    if len(units.values) < length:
        return np.zeros(0, np.uint64)
    hashes = RunHashes(units.values)
    at = np.flatnonzero(_has(crowded, _window_keys(hashes, length, gram)))
    end = units.bounds[np.searchsorted(units.bounds, at, "right")]
    at = at[at + length <= end]
    return hashes.between(at, at + length)


def cut_spans(units: Units, length: int, gram: int, crowded: np.ndarray | None = None,
              twice: np.ndarray | None = None):
    """``(start, windows, key, text, hash, dense)`` of every span.

    ``text`` is the text's number; ``dense`` tells that the span's first key is a crowded
    one. Such spans have only windows that the map ``twice`` has.
    """
    none = np.zeros(0, np.int64)
    nothing = none, none, none.astype(np.uint64), none, none.astype(np.uint64), none.astype(bool)
    if len(units.values) < length:
        return nothing
    hashes = RunHashes(units.values)
    keys = _window_keys(hashes, length, gram)
    dense, wanted = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    if crowded is not None:
        dense = _has(crowded, keys)
        if dense.any():
            wanted = ~dense | _has(twice, hashes.all(length))
            keys = np.where(dense, _window_keys(hashes, length, length // 2), keys)
    sizes = np.diff(units.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(keys)]
    at = np.flatnonzero(wanted & (np.arange(len(keys)) + length <= units.bounds[text + 1]))
    if not len(at):
        return nothing
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (keys[at[1:]] != keys[at[:-1]]) | (dense[at[1:]] != dense[at[:-1]]) \
        | ((at[1:] - units.bounds[text[at[1:]]]) % LONGEST_SPAN == 0)
    first = np.flatnonzero(new)
    start, windows = at[first], np.diff(np.append(first, len(at)))
    return (start, windows, keys[start], text[start],
            hashes.between(start, start + windows + length - 1), dense[start])


def within_itself(units: Units, length: int, gram: int, start: np.ndarray, windows: np.ndarray
                  ) -> np.ndarray:
    """Whether each span has its key's run of units twice, so that it may repeat itself.

    A run counts where it is the smallest of some window. Two of them that
    follow each other in a span, and are equal, tell; no repeat is missed.
    """
    width = length - gram + 1
    runs = RunHashes(units.values).all(gram)
    edge = np.zeros(width - 1, np.uint64)
    greatest = ~_smallest(~np.concatenate([edge, _smallest(runs, width), edge]), width)
    at = np.flatnonzero(greatest == runs)
    pairs = np.concatenate([[0], np.cumsum((np.diff(at) <= width) & (runs[at[1:]] == runs[at[:-1]]))])
    low, high = np.searchsorted(at, start), np.searchsorted(at, start + windows - 1 + width)
    return pairs[np.maximum(high - 1, low)] > pairs[low]


def _bit_map(keys: DataFrame) -> np.ndarray:
    """The keys' last bits as a map of fixed size."""
    at = F.col("key").bitwiseAND(F.lit((1 << BITS) - 1))
    words = keys.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def repeated_spans(docs: DataFrame, read: Callable[[pa.Array], Units], length: int, gram: int,
                   crowd: int = CROWDED) -> DataFrame:
    """A stored table of the spans that may hold repeated windows.

    ``doc_id, row, pos`` (unit of the text at which it starts), ``windows, key,
    digest, content``.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, SLICE_BYTES)):
            units = read(part.column("text"))
            start, windows, key, _, hash_, _ = cut_spans(units, length, gram)
            times = np.ones(len(start), np.int64)
            if len(start):
                times += within_itself(units, length, gram, start, windows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(hash_.view(np.int64)), pa.array(times)],
                names=["key", "hash", "times"])

    texts = numbered(docs).select("doc_id", F.col(ROW).alias("row"), "text")
    per_span = texts.select("text").mapInArrow(keys, "key bigint, hash bigint, times bigint").groupBy(
        "key", "hash").agg(F.sum("times").alias("n"))
    counts = stored(per_span.groupBy("key").agg(F.sum("n").alias("n"), F.count("*").alias("spans"))
                    .where("n > 1"), "repeated-keys")
    context = docs.sparkSession.sparkContext
    repeated = context.broadcast(_bit_map(counts))
    dense = _bit_map(counts.where(F.col("spans") > crowd))
    crowded = context.broadcast(dense if dense.any() else None)

    def wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, SLICE_BYTES)):
            found = crowded_windows(read(part.column("text")), length, gram, crowded.value)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["key"])

    twice = context.broadcast(_bit_map(texts.select("text").mapInArrow(wholes, "key bigint").groupBy("key").agg(
        F.count("*").alias("n")).where("n > 1")) if dense.any() else None)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, SLICE_BYTES)):
            units = read(part.column("text"))
            start, windows, key, text, _, dense = cut_spans(units, length, gram, crowded.value, twice.value)
            keep = _has(repeated.value, key) | dense
            start, windows, key, text = (x[keep] for x in (start, windows, key, text))
            content = [units.content(a, a + n + length - 1)
                       for a, n in zip(start.tolist(), windows.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), part.column("row").take(pa.array(text)),
                 pa.array(start - units.bounds[text]), pa.array(windows), pa.array(key.view(np.int64)),
                 pa.array([xxhash.xxh3_128_digest(x) for x in content], pa.binary()),
                 pa.array(content, pa.binary())],
                names=["doc_id", "row", "pos", "windows", "key", "digest", "content"])

    return stored(texts.mapInArrow(
        spans, "doc_id bigint, row bigint, pos bigint, windows bigint, key bigint, digest binary, "
               "content binary"), "repeated-spans")


# Content that is compared at once, unless one key has more.
GROUP_BYTES = 1 << 19
# Spans that a task gathers to merge equal ones, and rows that it passes on at once.
TASK_BYTES = 16 << 20
SENT_ROWS = 2000
_SPAN = ("key bigint, digest binary, doc_id bigint, row bigint, pos bigint, windows bigint, "
         "content binary")


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal spans as one row: the first in document order, and ``n``, how many they are."""
    def merge(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        digest = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(-1, 2)
        order = np.lexsort((*(rows[c].to_numpy() for c in ("pos", "row", "doc_id")), *digest.T))
        new = np.ones(len(order), bool)
        new[1:] = (digest[order[1:]] != digest[order[:-1]]).any(1)
        first = np.flatnonzero(new)
        counts = pa.array(np.diff(np.append(first, len(order))), pa.int64())
        yield from rows.take(pa.array(order[first])).append_column("n", counts).to_batches(SENT_ROWS)

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > TASK_BYTES:
            yield from merge(held)
            held, size = [], 0
    if held:
        yield from merge(held)


def compare_spans(spans: DataFrame, compare: Callable[[list[dict]], Iterator[list[tuple[int, int]]]]
                  ) -> DataFrame:
    """Ranges of units to remove: ``row, start, end``.

    ``compare`` gets different spans, keys complete and in document order, with
    ``content, windows, n`` (how often the span occurs) and gives for each the
    ranges of windows that are repeats at its first occurrence. ``later`` ranges,
    those of further occurrences, are all of their windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: dict[bytes, dict] = {}
        size, key = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size >= GROUP_BYTES and row["key"] != key:
                    yield result(list(group.values()))
                    group, size = {}, 0
                key = row["key"]
                first = group.setdefault(row["digest"], row)  # rows are in document order
                if first is row:
                    size += len(row["content"])
                else:
                    first["n"] += row["n"]
        if group:
            yield result(list(group.values()))

    def result(group: list[dict]) -> pa.RecordBatch:
        found = [[{"a": int(a), "b": int(b)} for a, b in x] for x in compare(group)]
        return pa.RecordBatch.from_arrays(
            [pa.array([x[c] for x in group], t) for c, t in
             (("key", pa.int64()), ("digest", pa.binary()), ("row", pa.int64()), ("pos", pa.int64()))]
            + [pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))],
            names=["key", "digest", "first_row", "first_pos", "ranges"])

    parts = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    different = spans.select(
        "key", "digest", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc_id"), "row", "pos", "windows",
        "content").mapInArrow(_merge_equal, f"{_SPAN}, n bigint")
    ranges = different.repartition(parts, "key").sortWithinPartitions("key", "doc_id", "row", "pos").mapInArrow(
        run, "key bigint, digest binary, first_row bigint, first_pos bigint, "
             "ranges array<struct<a: bigint, b: bigint>>")
    first = (F.col("row") == F.col("first_row")) & (F.col("pos") == F.col("first_pos"))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("a"), F.col("windows").alias("b")))
    return spans.drop("content", "doc_id").join(stored(ranges, "span-ranges"), ["key", "digest"]).select(
        "row", "pos", F.explode(F.when(first, F.col("ranges")).otherwise(whole)).alias("x")
    ).select("row", (F.col("pos") + F.col("x.a")).alias("start"), (F.col("pos") + F.col("x.b")).alias("end"))


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``ranges``: the sorted ranges of windows to remove, or NULL."""
    own = stored(ranges.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end")))
                                           .alias("ranges")), "document-ranges")
    return numbered(docs).select("doc_id", "text", F.col(ROW).alias("row")).join(own, "row", "left") \
        .select("doc_id", "text", "ranges")


def merged(ranges: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Ranges of windows as unbroken runs of the units that they cover."""
    runs: list[tuple[int, int]] = []
    for x in ranges or ():
        a, b = x["start"], x["end"] + length - 1
        if runs and a <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(b, runs[-1][1])
        else:
            runs.append((a, b))
    return runs


def ranges_where(flags: np.ndarray) -> list[tuple[int, int]]:
    """The unbroken stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))
