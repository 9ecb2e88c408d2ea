"""Remove repeated byte strings with suffix arrays.

Every string of ``LENGTH`` bytes that starts at more than one place, in another
document or the same one, is removed at all of them. Candidates meet by
:mod:`recordkit.llm.repeats`; in each group a suffix array brings equal strings
next to each other. It is built in two stages: only suffixes that are smaller
than their successors are sorted, the others follow from them by going through
the buckets of first bytes once. Common prefixes of neighbours then show which
strings are equal.

Defined cases: NULL counts as an empty text; texts shorter than ``LENGTH`` stay as
they are; of repeated rows all repeated strings go, in every row; an empty table
gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.common import documents, settled
from recordkit.llm.repeats import (
    SLICE_BYTES, RunHashes, Units, compare_spans, cut_spans, merged, ranges_where, repeated_spans, with_ranges,
)
from recordkit.llm.tokens import text_slices

LENGTH = 400
GRAM = 32
# Steps of eight bytes in which suffixes are compared as numbers.
WORDS = 4
# Bytes of text up to which one suffix array compares a group of spans whole.
LARGE = 1 << 20
# Text from which strings are removed at once.
KEPT_BYTES = 4 << 20


def sorted_suffixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the ``depth`` bytes that follow each.

    Eight bytes at a time are compared as numbers. The few suffixes that are
    still equal after ``WORDS`` steps are compared as strings.
    """
    words = np.ndarray((len(text) + 1,), ">u8", text + bytes(8), strides=(1,))
    end = len(text)
    order = starts[np.argsort(words[starts].astype(np.uint64), kind="stable")]
    tied = np.arange(len(order))
    group = np.zeros(len(order), np.int64)
    for at in range(0, 8 * WORDS, 8):
        if at:
            here = order[tied]
            next_word = words[np.minimum(here + at, end)].astype(np.uint64)
            by_word = np.lexsort((next_word, group))
            order[tied] = here[by_word]
        else:
            next_word, by_word = words[order].astype(np.uint64), slice(None)
        next_word = next_word[by_word]
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = (next_word[1:] != next_word[:-1]) | (group[1:] != group[:-1])
        alone = new[1:] & new[:-1]
        group = np.cumsum(new[:-1])[~alone]
        tied = tied[~alone]
        if not len(tied):
            return order
    rest = order[tied].tolist()
    keys = [text[i:i + depth] for i in rest]
    order[tied] = [rest[k] for k in sorted(range(len(rest)), key=keys.__getitem__)]
    return order


def suffix_array(text: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of suffixes, ordered by their first ``depth`` bytes at least.

    With ``wanted``, a mask of starts, only these are returned, and no others are
    sorted than those from which they follow.
    """
    t = np.frombuffer(text, np.uint8)
    n = len(t)
    if not n:
        return np.zeros(0, np.int64)
    wanted = np.ones(n, bool) if wanted is None else wanted
    # A suffix is smaller than its successor if the next different byte is greater.
    changes = np.append(np.flatnonzero(t[1:] != t[:-1]), n - 1)
    change = np.repeat(changes, np.diff(np.concatenate([[-1], changes])))
    rising = np.zeros(n, bool)
    inner = change < n - 1
    rising[inner] = t[change[inner] + 1] > t[change[inner]]
    # A falling suffix follows from its successor, so that is needed too.
    at = np.arange(n)
    last_wanted = np.maximum.accumulate(np.where(wanted, at, -1))
    last_rising = np.maximum.accumulate(np.concatenate([[-1], np.where(rising, at, -1)[:-1]]))
    needed = wanted | (last_wanted > last_rising)
    direct = sorted_suffixes(text, np.flatnonzero(rising & needed), depth)
    bounds = np.searchsorted(t[direct], np.arange(257))

    order: list[np.ndarray] = []
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        waiting[t[-1]].append(np.array([n - 1]))
    for byte in range(256):
        found = waiting[byte]
        latest = np.concatenate(found) if found else np.zeros(0, np.int64)
        while len(latest):  # runs of one byte follow from their shorter ends
            latest = latest[latest > 0] - 1
            latest = latest[(t[latest] == byte) & needed[latest]]
            found.append(latest)
        bucket = np.concatenate([*found, direct[bounds[byte]:bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(t[before] > byte) & needed[before]]
        first = t[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[t[part[0]]].append(part)
    found = np.concatenate(order)
    return found[wanted[found]]


def equal_neighbours(text: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares ``length`` bytes with the one before it in ``order``.

    Hashes of the prefixes rule out nearly all others; the rest are compared.
    """
    prefixes = RunHashes(np.frombuffer(text, np.uint8) + np.uint64(1)).all(length)
    same = np.zeros(len(order), bool)
    for k in np.flatnonzero(prefixes[order[1:]] == prefixes[order[:-1]]).tolist():
        a, b = int(order[k]), int(order[k + 1])
        same[k + 1] = text[a:a + length] == text[b:b + length]
    return same


def repeated_windows(group: list[dict], length: int = LENGTH) -> Iterator[list[tuple[int, int]]]:
    """For each span of a group, the ranges of its strings that start elsewhere too."""
    if sum(len(x["content"]) for x in group) <= LARGE:
        yield from _compared([(x["content"], x["windows"], x["n"]) for x in group], length)
        return
    # Around a very common string, spans differ in what surrounds it. Without that they are few.
    cut = [[] for _ in group]
    times: dict[bytes, int] = {}
    for k, a, b in _candidates(group, length):
        part = group[k]["content"][a:b + length - 1]
        cut[k].append((a, part))
        times[part] = times.get(part, 0) + group[k]["n"]
    found = _in_turn(times, length)
    for own in cut:
        yield [(start + a, start + b) for start, part in own for a, b in found[part]]


def _candidates(group: list[dict], length: int) -> Iterator[tuple[int, int, int]]:
    """``(span, start, end)`` of the strings whose hash occurs twice or more in the group."""
    def hashes() -> Iterator[tuple[int, np.ndarray]]:
        for k, x in enumerate(group):
            yield k, RunHashes(np.frombuffer(x["content"], np.uint8) + np.uint64(1)).all(length)

    every = np.empty(sum(x["windows"] for x in group), np.uint64)
    at = 0
    for _, own in hashes():
        every[at:at + len(own)] = own
        at += len(own)
    every.sort()
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    del every
    for k, own in hashes():
        place = np.minimum(np.searchsorted(twice, own), max(len(twice) - 1, 0))
        again = twice[place] == own if len(twice) else np.zeros(len(own), bool)
        for a, b in ranges_where(again | (group[k]["n"] > 1)):
            yield k, a, b


def _in_turn(times: dict[bytes, int], length: int) -> dict[bytes, list[tuple[int, int]]]:
    """The ranges of repeated strings of each text, which occurs so many times.

    The texts are cut again, by the smallest run of half a string. Equal strings have the
    same one, so a suffix array needs only the pieces of some runs, and equal pieces once.
    """
    texts, spans, at = list(times), [], 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and size < SLICE_BYTES:
            to, size = to + 1, size + len(texts[to])
        units = byte_units(pa.array(texts[at:to], pa.binary()))
        start, windows, key, text, *_ = cut_spans(units, length, length // 2)
        spans.append(np.stack([key.view(np.int64), text + at, start - units.bounds[text], windows]))
        at = to
    rows = np.concatenate(spans, axis=1) if spans else np.zeros((4, 0), np.int64)
    found: dict[bytes, list[dict]] = {text: [] for text in texts}
    places: dict[bytes, list[tuple[bytes, int]]] = {}

    def compare() -> None:
        pieces = [(p, len(p) - length + 1, sum(times[t] for t, _ in own)) for p, own in places.items()]
        for own, ranges in zip(places.values(), _compared(pieces, length)):
            for text, start in own:
                found[text] += [{"start": start + a, "end": start + b} for a, b in ranges]

    size, last = 0, None
    for key, k, start, windows in rows[:, np.argsort(rows[0], kind="stable")].T.tolist():
        if size >= LARGE and key != last:
            compare()
            places.clear()
            size = 0
        last, piece = key, texts[k][start:start + windows + length - 1]
        size += 0 if piece in places else len(piece)
        places.setdefault(piece, []).append((texts[k], start))
    compare()
    return {text: merged(sorted(own, key=lambda x: x["start"]), 1) for text, own in found.items()}


def _compared(spans: list[tuple[bytes, int, int]], length: int) -> Iterator[list[tuple[int, int]]]:
    """The ranges of repeated strings of each ``(content, windows, times)``, by one suffix array."""
    text = b"".join(x[0] for x in spans)
    if not text:
        return
    starts = np.concatenate([[0], np.cumsum([len(x[0]) for x in spans])])
    times = np.zeros(len(text), np.int64)  # how often the string at each place occurs as such
    for at, (_, windows, n) in zip(starts, spans):
        times[at:at + windows] = n
    order = suffix_array(text, length, times > 0)
    heads = np.flatnonzero(~equal_neighbours(text, order, length))
    total = np.add.reduceat(times[order], heads)
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.repeat(total > 1, np.diff(np.append(heads, len(order))))
    for at, (_, windows, _) in zip(starts, spans):
        yield ranges_where(repeated[at:at + windows])


def byte_units(texts: pa.Array) -> Units:
    """The UTF-8 bytes of texts."""
    parts = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    data = b"".join(parts)
    return Units(np.frombuffer(data, np.uint8) + np.uint64(1),
                 np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64),
                 lambda a, b: data[a:b])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, KEPT_BYTES)):
        texts = batch.column("text").cast(pa.binary())
        runs = [merged(x.as_py(), LENGTH) for x in batch.column("ranges")]
        kept = []
        for text, own in zip(texts, runs):
            text, at, parts = text.as_py() or b"", 0, []
            for a, b in own:
                parts.append(text[at:a])
                at = b
            kept.append(b"".join([*parts, text[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t.as_py() or b"") for t in texts], pa.int64()),
             pa.array([sum(b - a for a, b in x) for x in runs], pa.int64()),
             pa.array([len(x) for x in runs], pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes that stay."""
    docs = settled(docs)
    spans = repeated_spans(docs, byte_units, LENGTH, GRAM)
    return with_ranges(docs, compare_spans(spans, repeated_windows)).mapInArrow(
        _kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings of the whole ``documents`` table, with a digest of what stays."""
    return remove_repeated_strings(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
