"""Language identification with string kernels.

Two texts are alike when many short byte sequences (one to three bytes) occur
in both: a blended-spectrum presence kernel. Texts are compared with a fixed
number of landmark texts only (Nystroem's approximation), and kernel ridge
regression, one language against the rest, weighs these comparisons. Whole texts
are read in blocks of 4 KB, whose scores are averaged; the comparisons of
many blocks are one matrix product.

The classifier is fitted on a sample of at most ``PER_LANGUAGE`` different texts
of every language. Of a text over ``TRAINING_CHARS`` characters it learns
``EXCERPTS`` parts, spread from start to end. Every document is scored whole.
One fifth of the documents, by a checksum of their id, is never learned from.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0;
repeated rows are scored one by one; without any usable label everything is
``und``. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.llm.common import documents
from recordkit.llm.tokens import text_slices

PER_LANGUAGE = 250
TRAINING_CHARS = 20_000
EXCERPTS = 5
LANDMARKS = 128
RIDGE = 1e-2
BLOCK = 4096
# Blocks compared at once, and known sequences times blocks; they bound the memory of very long texts.
BLOCKS_AT_ONCE = 512
CELLS_AT_ONCE = BLOCKS_AT_ONCE << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_GAP = bytes(ORDERS[-1])


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """Per order, the byte sequence that starts at each position, as a number under 2^24.

    Sequences of different orders get different numbers because texts hold no zero bytes.
    """
    wide = data.astype(np.int32)
    key = wide.copy()
    for order in ORDERS:
        if order > 1:
            key[:len(key) - order + 1] |= wide[order - 1:] << (8 * (order - 1))
        yield key


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, where each block begins, and each text's first block."""
    clean = [t.replace(b"\0", b" ") + _GAP for t in texts]
    sizes = np.array([len(t) for t in clean])
    counts = -(-sizes // BLOCK)
    first = np.concatenate([[0], np.cumsum(counts)])
    lengths = np.full(first[-1], BLOCK)
    lengths[first[1:] - 1] = sizes - (counts - 1) * BLOCK
    return np.frombuffer(b"".join(clean), np.uint8), np.concatenate([[0], np.cumsum(lengths)]), first


@dataclass
class KernelClassifier:
    """Landmarks (their sequences as a 0/1 matrix) and the weight of each for each language."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def lookup(self) -> np.ndarray:
        """Column of every known byte sequence; one column past the end for all others."""
        table = np.full(1 << 24, len(self.grams), np.min_scalar_type(len(self.grams)))
        table[self.grams] = np.arange(len(self.grams))
        return table

    def scores(self, texts: list[bytes], table: np.ndarray) -> np.ndarray:
        """One row per text, one score per language: the mean over the text's blocks."""
        data, bounds, first = _blocks(texts)
        found = self.compared(data, bounds, table) @ self.weights
        return np.add.reduceat(found, first[:-1]) / np.diff(first)[:, None]

    def compared(self, data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
        """The kernel of every block with every landmark."""
        step = max(1, min(BLOCKS_AT_ONCE, CELLS_AT_ONCE // (len(self.grams) + 1)))
        return np.vstack([
            _kernel(_presence(data, bounds[k:k + step + 1], table, len(self.grams)), self.landmarks)
            for k in range(0, len(bounds) - 1, step)])


def _presence(data: np.ndarray, bounds: np.ndarray, table: np.ndarray, width: int) -> np.ndarray:
    """Which known sequences start in each of the blocks between ``bounds``."""
    start, end = bounds[0], bounds[-1]
    real = np.flatnonzero(data[start:end])
    block = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[real]
    present = np.zeros((len(bounds) - 1, width + 1), np.float32)
    for key in _grams(data[start:end + ORDERS[-1] - 1]):
        present[block, table[key[real]]] = 1
    return present[:, :width]


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared sequences of every pair, scaled to 1 for equal sets; a constant column is added."""
    norms = np.sqrt(np.outer(np.maximum(a.sum(1), 1), np.maximum(b.sum(1), 1)))
    return np.hstack([a @ b.T / norms, np.ones((len(a), 1), np.float32)])


def fit(texts: list[bytes], labels: list[str], landmarks: int = LANDMARKS,
        ridge: float = RIDGE) -> KernelClassifier | None:
    """Fit the classifier on labelled texts; None without labels."""
    languages = sorted(set(labels))
    if not languages:
        return None
    data, bounds, first = _blocks(texts)
    label = np.repeat([languages.index(x) for x in labels], np.diff(first))
    rng = np.random.default_rng(0)
    chosen = np.concatenate([rng.permutation(np.flatnonzero(label == k))[:-(-landmarks // len(languages))]
                             for k in range(len(languages))])
    counts = np.zeros(1 << 24, np.int32)
    for start, end in zip(bounds[chosen], bounds[chosen + 1]):
        real = np.flatnonzero(data[start:end])
        for key in _grams(data[start:end + ORDERS[-1] - 1]):
            np.add.at(counts, key[real], 1)
    grams = np.flatnonzero(counts > 1)
    model = KernelClassifier(languages, grams, np.zeros(0), np.zeros(0))
    table = model.lookup()
    model.landmarks = np.vstack([_presence(data, bounds[c:c + 2], table, len(grams)) for c in chosen])
    k = model.compared(data, bounds, table).astype(np.float64)
    among = np.eye(k.shape[1]) * 1e-6
    among[:-1, :-1] += k[chosen][:, :-1]
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    share = 1 / np.bincount(label, minlength=len(languages))[label]  # languages count alike
    weighted = k * share[:, None]
    model.weights = np.linalg.solve(weighted.T @ k + ridge * among, weighted.T @ target) \
        .astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def excerpts(text: Column) -> Column:
    """``text``, or equally long parts from its start to its end if it is long."""
    width = TRAINING_CHARS // EXCERPTS
    step = (F.length(text) - width) / (EXCERPTS - 1)
    parts = [F.substr(text, F.floor(step * k).cast("int") + 1, F.lit(width)) for k in range(EXCERPTS)]
    return F.when(F.length(text) <= TRAINING_CHARS, text).otherwise(F.concat_ws(" ", *parts))


def training_texts(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """``lang, text``: per language the labelled texts with the smallest hashes of their ids.

    Rows are told apart by id and text, so that neither copies nor different
    texts under one id change how many texts a language has.
    """
    key = ["lang", "doc_id", "text_hash"]
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()
                        & F.col("text").isNotNull()).withColumn("text_hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash")
    chosen = usable.select(*key).withColumn("k", F.dense_rank().over(order)) \
        .where(F.col("k") <= per_language).select(*key).distinct()
    return usable.join(F.broadcast(chosen), key, "left_semi") \
        .select(*key, F.lower(excerpts(F.col("text"))).alias("text")) \
        .groupBy(*key).agg(F.min("text").alias("text")).select("lang", "text")


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> KernelClassifier | None:
    """Fit on the :func:`training_texts` of ``docs``."""
    rows = sorted(training_texts(docs, per_language).collect())
    return fit([r.text.encode() for r in rows], [r.lang for r in rows])


def predict(docs: DataFrame, model: KernelClassifier | None) -> DataFrame:
    """Per document: ``doc_id, held_out, lang_pred, score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.lookup() if model else None
        for batch in (part for whole in batches for part in text_slices(whole)):
            names, best = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            rows = np.flatnonzero(batch.column("letters").to_numpy(zero_copy_only=False))
            if model and len(rows):
                texts = batch.column("text").cast(pa.binary()).take(pa.array(rows)).to_pylist()
                scores = model.scores(texts, table)
                for row, k in zip(rows, scores.argmax(1)):
                    names[row] = model.languages[k]
                best[rows] = np.clip((scores.max(1) + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()),
                 pa.array(best)], names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.lower("text").alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    ).mapInArrow(run, "doc_id bigint, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled ``documents`` and predict the language of all of them."""
    docs = documents(spark, tables_dir)
    return predict(docs, train(docs))
