"""Remove repeated passages of words with suffix automata.

A word is removed when it lies in a window of ``WINDOW`` words that also starts
earlier: in a document with a smaller id, or further up in the same one. The
first occurrence of a passage stays.

The reference is the corpus itself. It is cut into shards by the keys of
:mod:`recordkit.llm.repeats`, which also bring every passage that could match to
the shard that holds it. Each shard has a suffix automaton; passages stream
through it in document order. The automaton gives, word by word, the length
of the longest match with everything before; from ``WINDOW`` on, the window that
ends there is a repeat.

Defined cases: NULL has no words; of rows with one ``doc_id`` the first comes
first; a NULL ``doc_id`` comes before all others; an empty table gives an empty
result. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.common import BLANKS, documents, settled
from recordkit.llm.repeats import (
    RunHashes, Units, compare_spans, merged, ranges_where, repeated_spans, with_ranges,
)

WINDOW = 20
GRAM = 6
_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))


class SuffixAutomaton:
    """All word sequences seen so far, and the longest one that ends at the current word."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0
        self.state = self.matched = 0

    def begin(self) -> None:
        """Start a new passage; sequences don't cross into it."""
        self.last = self.state = self.matched = 0

    def feed(self, word: bytes) -> int:
        """Length of the longest match that ends with ``word``; then ``word`` is added."""
        follow, link, length = self.next, self.link, self.length
        state, matched = self.state, self.matched
        while state and word not in follow[state]:
            state = link[state]
            matched = length[state]
        if word in follow[state]:
            state, matched = follow[state][word], matched + 1
        self._add(word)
        while state and matched <= length[link[state]]:  # the state may have been split
            state = link[state]
        self.state, self.matched = state, matched
        return matched

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the shorter sequences of ``target``, those that continue ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, word: bytes) -> None:
        state = self.last
        if (known := self.next[state].get(word)) is not None:
            self.last = self._split(state, word, known)
            return
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[state] + 1)
        self.link.append(0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        self.last = new


def earlier_windows(group: list[dict], window: int = WINDOW) -> Iterator[list[tuple[int, int]]]:
    """For each span of a group, the ranges of its windows that occur in what came before."""
    automaton = SuffixAutomaton()
    for span in group:
        automaton.begin()
        matches = np.array([automaton.feed(word) for word in span["content"].split()])
        yield ranges_where(matches[window - 1:] >= window)


def word_units(texts: pa.Array) -> Units:
    """The words of texts between runs of ASCII white space."""
    parts = [(x or b"") + b" " for x in texts.cast(pa.binary()).to_pylist()]
    data = b"".join(parts)
    blank = _BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    hashes = RunHashes(np.frombuffer(data, np.uint8) + np.uint64(1)).between(start, end)
    bounds = np.searchsorted(start, np.concatenate([[0], np.cumsum([len(x) for x in parts])]))
    return Units(hashes, bounds, lambda a, b: b" ".join(data[start[a]:end[b - 1]].split()))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges")):
            own, at, parts = (text.as_py() or b"").split(), 0, []
            for a, b in merged(ranges.as_py(), WINDOW):
                parts += own[at:a]
                at = b
            parts += own[at:]
            words.append(len(own))
            removed.append(len(own) - len(parts))
            kept.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed`` and ``kept``, the words that stay."""
    docs = settled(docs)
    spans = repeated_spans(docs, word_units, WINDOW, GRAM)
    return with_ranges(docs, compare_spans(spans, earlier_windows)).mapInArrow(
        _kept, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table, with a digest of what stays."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
