"""Encode texts with a public tokenizer file, one distinct word at a time.

Encoding is by far the dearest step of every job that needs token ids, and the
words of a corpus repeat. For vocabularies that drop white space, a text's ids
are the ids of its words in order, so each worker encodes a word once, keeps
its ids, and puts texts together from them by array operations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"
# Words whose ids a worker keeps, and bytes of text that are put together at once.
CACHED_WORDS = 700_000
SLICE_BYTES = 4 << 20


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class WordEncoder:
    """Token ids of texts, for a tokenizer that drops white space between words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = self.ends[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1]), np.uint32)])
        self.ids[self.ends[-1]:ends[-1]] = [i for x in found for i in x]
        self.codes.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ends = np.concatenate([self.ends, ends])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each."""
        if len(self.codes) > CACHED_WORDS:
            self._forget()
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        codes = np.fromiter(map(self.codes.get, distinct, repeat(-1)), np.int64, len(distinct))
        if len(new := np.flatnonzero(codes < 0)):
            first = len(self.ends) - 1
            self._learn([distinct[i] for i in new])
            codes[new] = np.arange(first, first + len(new))
        word = codes[words.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int64)
        lengths = self.ends[word + 1] - self.ends[word]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(self.ends[word] - upto[:-1], lengths)
        take += np.arange(upto[-1])
        bounds = upto[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return self.ids[take], np.diff(bounds)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder; it lives as long as the worker and serves all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that each part has at most ``size`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    upto = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, done + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batches``, their documents' ids, and the document bounds in these.

    Every document ends with ``end_id``; a NULL text has only that.
    """
    words = encoder(path)
    for batch in batches:
        for part in text_slices(batch):
            ids, lengths = words.encode(pc.fill_null(part.column("text").cast(pa.string()), ""))
            bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
            out = np.full(bounds[-1], end_id, np.uint32)
            out[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
            yield part, out, bounds
