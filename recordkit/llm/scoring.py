"""Score texts by a language model learned from the same corpus.

Texts are lower-cased (A to Z) and read as words. A self-attention model
(:mod:`recordkit.llm.attention`) predicts their subword tokens; a text's score is
the logarithm of its probability. Beside it stands the score of a plain model of
word frequencies, with one added to every count.

Each task reads its texts in *chunks* of bounded size. A chunk has its different
words, each with its number in the chunk, its subwords and how often the training
texts have it; the texts become lists of these numbers. Only these are kept, packed,
and everything else is made of them where it is needed. Word counts are added up by
Spark, and every chunk gets back those of its own words. All training texts, in pieces,
go to the training of the attention model: tasks improve the model at the same time,
with another part of their chunks' pieces in every round, and their results are
averaged after it. Both grow with the corpus, and no task needs all of either.

Defined cases: NULL and blank texts have only their end; NULL ids belong to the
training texts; repeated rows are texts of their own. Without training texts all
tokens are equally probable. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.llm.attention import Stream, Vocabulary, log_probabilities, trained
from recordkit.llm.common import documents, stored
from recordkit.llm.tokens import text_slices

BYTE_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20
# Text per chunk, and words in a piece of a training text.
CHUNK_BYTES = 16 << 20
PIECE = 512
# Chunks whose pieces a task trains with at once, and rounds after which copies are averaged.
CHUNKS_PER_COPY = 8
ROUNDS = 4
# Words whose subwords a worker keeps, unless one chunk has more, and words encoded as one text.
CACHED_WORDS = 400_000
TOGETHER = 20_000
# The letter that stands for a space in the vocabulary.
SPACE = "\u0120"
# Tokens scored at once.
SCORED = 1 << 17


@lru_cache(maxsize=1)
def tokenizer(path: str):
    """The worker's tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


class KnownWords:
    """Subword ids of words. A worker keeps those that it has met, for all of its chunks."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        self.end = self.tokenizer.token_to_id("<|endoftext|>")
        entries = (self.tokenizer.id_to_token(i) or "" for i in range(self.end + 1))
        self.opens = np.array([x.startswith(SPACE) for x in entries])
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(x.ids for x in found), np.int32)

    def _learn(self, words: list[str]) -> None:
        # Many words are encoded as one text, in which each begins with the token that has its space.
        for a in range(0, len(words), TOGETHER):
            own = words[a:a + TOGETHER]
            ids = self._encoded(["".join(f" {w}" for w in own)])
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(own) and not any(w[0].isspace() or w[-1].isspace() for w in own):
                sizes = np.diff(np.append(starts, len(ids)))
            else:  # white space beyond ASCII may join that between words
                each = [self._encoded([f" {w}"]) for w in own]
                ids, sizes = np.concatenate(each), np.array([len(x) for x in each])
            self.codes.update(zip(own, range(len(self.sizes), len(self.sizes) + len(own))))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def subwords(self, words: list[str]) -> Subwords:
        """Token ids of ``words``, numbered in their order."""
        new = [w for w in words if w not in self.codes]
        if len(self.codes) + len(new) > CACHED_WORDS:
            self._forget()
            new = words
        self._learn(new)
        own = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        return Subwords(self.ids, self.sizes, self.end).only(own)


@lru_cache(maxsize=1)
def known_words(path: str) -> KnownWords:
    """The worker's words; they live as long as the worker."""
    return KnownWords(path)


class Chunk:
    """Texts as numbers of words, gathered slice by slice."""

    def __init__(self):
        self.rows, self.words, self.lengths, self.size = [], [], [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        lists = pc.ascii_split_whitespace(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
        words = lists.flatten()
        real = pc.not_equal(words, "")  # white space at an end makes an empty word
        upto = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
        self.lengths.append(np.diff(upto[lists.offsets.to_numpy() - lists.offsets[0].as_py()]))
        self.words.append(words.filter(real))
        self.rows.append(batch.select(["doc_id", "held_out"]))
        self.size += batch.column("text").nbytes

    def finished(self, number: int, path: str) -> pa.RecordBatch:
        """A row with the chunk's texts, and its words and their subwords."""
        written = pa.chunked_array(self.words).combine_chunks().dictionary_encode()
        words = pc.ascii_lower(written.dictionary).dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int32)[written.indices.to_numpy()]
        lengths = np.concatenate(self.lengths)
        rows = pa.Table.from_batches(self.rows)
        learned = ~rows["held_out"].to_numpy()
        times = np.bincount(codes[np.repeat(learned, lengths)], minlength=len(words.dictionary))
        parts = known_words(path).subwords(words.dictionary.to_pylist())
        counts = np.bincount(parts.ids, np.repeat(times, parts.sizes), minlength=parts.end + 1).astype(np.int64)
        counts[parts.end] = learned.sum()
        used = np.flatnonzero(counts)
        own = pa.StructArray.from_arrays(
            [words.dictionary.cast(pa.string()), pa.array(np.arange(len(times)), pa.int32()), pa.array(times)],
            ["word", "code", "n"])
        tokens = pa.StructArray.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *(one(rows[c].combine_chunks()) for c in ("doc_id", "held_out")),
             *(pa.array([packed(x)], pa.binary()) for x in (lengths, codes, parts.values())), one(own), one(tokens)],
            schema=_CHUNK)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed. Their first bytes lie together, then their second ones, as these are alike."""
    planes = np.ascontiguousarray(numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of :func:`packed`."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


class Subwords:
    """Token ids of numbered words."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, end: int):
        self.ids, self.sizes, self.end = ids, sizes, end
        self.starts = np.cumsum(sizes) - sizes

    def _of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` one after the other, and how many come before each."""
        sizes = self.sizes[words]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(upto[-1]) + np.repeat(self.starts[words] - upto[:-1], sizes)], upto

    def only(self, words: np.ndarray) -> Subwords:
        """The same for some of the words, numbered anew."""
        return Subwords(self._of(words)[0], self.sizes[words], self.end)

    def values(self) -> np.ndarray:
        """All of it as numbers in a row."""
        return np.concatenate([[len(self.sizes), self.end], self.sizes, self.ids])

    @classmethod
    def of_values(cls, values: np.ndarray) -> Subwords:
        n, end = int(values[0]), int(values[1])
        return cls(values[n + 2:], values[2:n + 2].astype(np.int64), end)

    def texts(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts, which lie in ``codes`` between ``bounds``, and how many each has with its end."""
        ids, upto = self._of(codes)
        lengths = np.diff(upto[bounds - bounds[0]])
        tokens = np.full(len(ids) + len(lengths), self.end, np.int32)
        tokens[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
        return tokens, lengths + 1


def _pieces(parts: Subwords, codes: np.ndarray, bounds: np.ndarray, learned: np.ndarray, seed: int,
            done: int = 0, rounds: int = 1) -> list[bytes]:
    """The tokens of all training texts, in pieces and in random order; with ``rounds``, those of one round."""
    n = -(-np.maximum(np.diff(bounds)[learned], 1) // PIECE)
    text = np.repeat(learned, n)
    part = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    pieces = []
    for k in np.random.default_rng(seed).permutation(len(text))[done::rounds].tolist():
        first = bounds[text[k]] + part[k] * PIECE
        last = min(first + PIECE, bounds[text[k] + 1])
        tokens, _ = parts.texts(codes[first:last], np.array([0, last - first]))
        tokens = tokens if last == bounds[text[k] + 1] else tokens[:-1]  # only the last piece has the end
        pieces.append(tokens.tobytes())
    return pieces


_CHUNK = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
    ("lengths", pa.binary()), ("codes", pa.binary()), ("subwords", pa.binary()),
    ("words", pa.list_(pa.struct([("word", pa.string()), ("code", pa.int32()), ("n", pa.int64())]))),
    ("tokens", pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())])))])
_CHUNK_SQL = ("chunk bigint, doc_ids array<bigint>, held_out array<boolean>, lengths binary, codes binary, "
              "subwords binary, words array<struct<word: string, code: int, n: bigint>>, "
              "tokens array<struct<token: bigint, n: bigint>>")


def _texts(chunk: dict[str, pa.Scalar]) -> tuple[Subwords, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's subwords, its texts as ``codes`` between ``bounds``, and which ones are held out."""
    lengths, codes, parts = (unpacked(chunk[c].as_py()) for c in ("lengths", "codes", "subwords"))
    held_out = chunk["held_out"].values.to_numpy(zero_copy_only=False).astype(bool)
    return Subwords.of_values(parts), codes, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), held_out


def text_chunks(docs: DataFrame, path: str) -> DataFrame:
    """A stored table of chunks: texts as numbers of words, and these words."""
    size = CHUNK_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chunk = TaskContext.get().partitionId() << 32, Chunk()
        for part in (p for b in batches for p in text_slices(b, SLICE_BYTES)):
            chunk.add(part)
            if chunk.size >= size:
                yield chunk.finished(number, path)
                number, chunk = number + 1, Chunk()
        if chunk.rows:
            yield chunk.finished(number, path)

    return stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "held_out").mapInArrow(
        run, _CHUNK_SQL), "text-chunks")


def _stream(vocabulary: Vocabulary, tokens: np.ndarray, lengths: np.ndarray, end: int) -> Stream:
    return Stream(vocabulary.rank[tokens], lengths, int(vocabulary.rank[end]), vocabulary.known)


def fit(chunks: DataFrame, number: int, vocabulary: Vocabulary, end: int) -> np.ndarray:
    """The attention model, trained on all pieces of all chunks, of which there are ``number``.

    Every task that reads them trains a copy. There are as many copies as cores, or more
    where one would get too many chunks. The copies are averaged in groups of 16,
    and these again, so no task holds more models than that however many chunks there are.
    """
    context = chunks.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    rounds, together = ROUNDS, CHUNKS_PER_COPY

    def improve(start, done: int):
        def pieces(chunk: dict[str, pa.Scalar]) -> list[np.ndarray]:
            parts, codes, bounds, held_out = _texts(chunk)
            own = _pieces(parts, codes, bounds, np.flatnonzero(~held_out), chunk["chunk"].as_py(), done, rounds)
            return [np.frombuffer(x, np.int32) for x in own]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, model, n = TaskContext.get().partitionId(), start.value, 0
            found = (pieces({c: batch.column(c)[k] for c in batch.schema.names})
                     for batch in batches for k in range(len(batch)))
            while part := list(islice(found, together)):
                texts = list(chain.from_iterable(part))
                if texts:
                    stream = _stream(shared.value, np.concatenate(texts), np.array([len(x) for x in texts]), end)
                    model = trained(shared.value, model, stream, done, rounds, own + n)
                    n += len(part)
            if n:
                yield pa.RecordBatch.from_pydict({"copy": [own // 16], "model": [model.tobytes()], "n": [n]})
        return run

    def average(own: pa.Table) -> pa.Table:
        n = own["n"].to_numpy()
        models = (np.frombuffer(x.as_py(), np.float32) * np.float32(k / n.sum()) for x, k in zip(own["model"], n))
        model = next(models).copy()
        for other in models:
            model += other
        return pa.table({"copy": [own["copy"][0].as_py() // 16], "model": pa.array([model.tobytes()], pa.binary()),
                         "n": [int(n.sum())]})

    model = vocabulary.initial()
    texts = chunks.select("chunk", "held_out", "lengths", "codes", "subwords").coalesce(
        max(context.defaultParallelism, -(-number // together)))
    for k in range(rounds):
        copies = texts.rdd.getNumPartitions()
        found = texts.mapInArrow(improve(context.broadcast(model), k), "copy bigint, model binary, n bigint")
        while copies > 1:
            copies = -(-copies // 16)
            found = found.groupBy("copy").applyInArrow(average, "copy bigint, model binary, n bigint")
        trained_model = found.first()  # none if the pieces were too few for this round
        model = np.frombuffer(trained_model["model"], np.float32) if trained_model else model
    return model


_SCORED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
           "base_score double, score double")


def score_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Scores of ``docs``, learned from those without ``held_out``.

    ``doc_id, held_out, n_tokens`` (words and the end), ``n_known`` (those that the
    training texts have), ``train_tokens`` (of all training texts), ``base_score`` and
    ``score`` (decimal logarithms).
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    end, size = tokenizer(path).token_to_id("<|endoftext|>"), tokenizer(path).get_vocab_size()
    chunks = text_chunks(docs, path)
    tokens = chunks.select(F.inline("tokens")).groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[tokens["token"].to_numpy()] = tokens["n"].to_numpy()
    vocabulary, ends, parts = Vocabulary(counts), int(counts[end]), max(1, chunks.count())
    # Each word comes once per chunk; its first chunk stands for it where different words are counted.
    same = Window.partitionBy("word")
    words = stored(chunks.select(F.col("chunk").alias("of"), F.inline("words")).select(
        "of", "code", F.sum("n").over(same).alias("count"), (F.min("of").over(same) == F.col("of")).alias("first")),
        "word-counts")
    whole = words.where("first and count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, different = whole[0] + ends, whole[1] + (ends > 0)
    context = docs.sparkSession.sparkContext
    model = context.broadcast((vocabulary, fit(chunks, parts, vocabulary, end) if ends else vocabulary.initial()))

    def score(own: pa.Table, counted: pa.Table) -> pa.Table:
        vocabulary, vector = model.value
        chunk = {c: own[c][0] for c in own.column_names}
        subwords, codes, bounds, held_out = _texts(chunk)
        times = np.zeros(len(subwords.sizes), np.int64)
        times[counted["code"].to_numpy()] = counted["count"].to_numpy()
        logs = np.log10((times + 1) / (total + different + 1))
        sums = lambda values, cuts: np.diff(np.concatenate([[0], np.cumsum(values)])[cuts])
        base = sums(logs[codes], bounds) + np.log10((ends + 1) / (total + different + 1))
        known = sums((times > 0)[codes], bounds) + (ends > 0)
        scores, at = np.zeros(len(held_out)), 0
        while at < len(scores):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SCORED // 4, "right")) - 1)
            ids, lengths = subwords.texts(codes[bounds[at]:bounds[to]], bounds[at:to + 1])
            found = log_probabilities(vocabulary, vector, _stream(vocabulary, ids, lengths, subwords.end))
            scores[at:to] = sums(found.astype(np.float64), np.concatenate([[0], np.cumsum(lengths)])) / np.log(10)
            at = to
        return pa.table([chunk["doc_ids"].values, pa.array(held_out), pa.array(np.diff(bounds) + 1), pa.array(known),
                         pa.array(np.full(len(scores), total)), pa.array(base), pa.array(scores)],
                        names=[x.split()[0] for x in _SCORED.split(", ")])

    return chunks.drop("words", "tokens").repartition(parts, "chunk").groupBy("chunk").cogroup(
        words.select("of", "code", "count").repartition(parts, "of").groupBy("of")).applyInArrow(score, _SCORED)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh of it is held out of training."""
    docs = documents(spark, tables_dir)
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(docs.select("doc_id", "text", F.coalesce(part == 2, F.lit(False)).alias("held_out")))
