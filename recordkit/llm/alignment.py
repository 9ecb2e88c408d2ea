"""Align the tokens of two tokenizers on the same texts, and count which ones go together.

Both tokenizers cut the same bytes, so two tokens are linked where they end at the
same byte. These places cut a text into groups of tokens that cover the same bytes.
How often two token ids are linked in the whole corpus tells which token of one
vocabulary stands for which of the other.

The work on a task's texts is done on Arrow columns: token lists are flattened,
running sums of token lengths give the ends, a hash join on the ends gives the
links, and a group-by counts them. A task hands over its texts in *chunks* of
bounded size, each with the counts of its own pairs. Spark adds these up, and every
chunk gets back the corpus-wide counts of the pairs it holds: tables of pairs are
moved, which grow far slower than texts, and no task ever needs all pairs.

The first tokenizer gets a text with a space before it, the second one puts that
there itself. Special tokens are never made; their strings are plain text.

Defined cases: NULL and empty texts have no tokens, nor have texts that one of the
tokenizers doesn't give back byte by byte (as with U+2581, which the second one uses
for spaces). NULL and repeated ids are documents of their own. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.llm.common import documents, stored
from recordkit.llm.tokens import text_slices

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Text that is aligned at once, text whose pairs are counted together, and the longest text encoded whole.
SLICE_BYTES = 1 << 20
CHUNK_BYTES = 8 << 20
WHOLE_TEXT = 1 << 16
SEPARATORS = ",|;"
# Words whose ids a worker keeps.
CACHED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """The byte for which each letter stands in byte-level vocabularies.

    Printable bytes stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and their ids as text."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_file)
        letters = byte_letters()
        size = self.first.get_vocab_size(with_added_tokens=True)
        entries = (self.first.id_to_token(i) or "" for i in range(size))
        self.first_bytes = pa.array([bytes(letters.get(c, 0x3F) for c in x) for x in entries], pa.large_binary())
        self.second_bytes = pa.array([self._piece(i) for i in range(self.second.vocab_size())], pa.large_binary())
        ids = range(max(size, self.second.vocab_size()))
        self._forget()
        self.written = pa.array([f"{i}{mark}".encode() for i in ids for mark in SEPARATORS], pa.large_binary())

    def _piece(self, token: int) -> bytes:
        piece = self.second.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(token) \
            else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.apart = np.zeros(0, bool)  # whether a word stands between single spaces
        self.ids = [np.zeros(0, np.int32)] * 2
        self.ends = [np.zeros(1, np.int64)] * 2

    def _learn(self, words: list[str]) -> np.ndarray:
        """Numbers for new words, whose ids are kept."""
        start = len(self.apart)
        found = ([x.ids for x in self.first.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)],
                 self.second.encode(words, num_threads=1))
        for k, ids in enumerate(found):
            ends = self.ends[k][-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)
            self.ids[k] = np.concatenate([self.ids[k], np.fromiter(chain.from_iterable(ids), np.int32)])
            self.ends[k] = np.concatenate([self.ends[k], ends])
        self.apart = np.concatenate([self.apart, [bool(_WORD.fullmatch(w)) for w in words]])
        return np.arange(start, len(self.apart))

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token ids of both tokenizers.

        Both begin a new token at a single space, so a word between two of them
        always has the same ids and is encoded once. Other texts are encoded whole.
        """
        if len(self.codes) > CACHED_WORDS or len(self.ids[0]) > 16 * CACHED_WORDS:
            self._forget()
        lists = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        codes = np.fromiter(map(self.codes.get, distinct, repeat(-1)), np.int64, len(distinct))
        if len(new := np.flatnonzero(codes < 0)):
            codes[new] = self._learn([distinct[k] for k in new])
            self.codes.update((distinct[k], int(codes[k])) for k in new)
        codes = codes[words.indices.to_numpy()]
        known, bounds = len(self.apart), lists.offsets.to_numpy()
        whole = np.unique(pc.list_parent_indices(lists).to_numpy()[~self.apart[codes]])
        if len(whole):
            parts = [cut_at_words(texts[k]) for k in whole]
            own = np.split(self._learn([p for x in parts for p in x]), np.cumsum([len(x) for x in parts])[:-1])
            each = np.split(codes, bounds[1:-1])
            for k, x in zip(whole, own):
                each[k] = x
            codes, bounds = np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])
        found = []
        for ids, ends in zip(self.ids, self.ends):
            sizes = ends[codes + 1] - ends[codes]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(upto[-1]) + np.repeat(ends[codes] - upto[:-1], sizes)
            found.append(pa.LargeListArray.from_arrays(pa.array(upto[bounds]), pa.array(ids[at])))
        self.apart = self.apart[:known]
        self.ends = [x[:known + 1] for x in self.ends]
        self.ids = [x[:e[-1]] for x, e in zip(self.ids, self.ends)]
        return tuple(found)


# A word that white space doesn't touch; U+2581 is a space to the second tokenizer.
_WORD = re.compile(r"[^\s▁](.*[^\s▁])?", re.DOTALL)
_WORD_START = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def cut_at_words(text: str, size: int = WHOLE_TEXT) -> list[str]:
    """``text`` in parts of about ``size`` characters, cut at single spaces, which go."""
    parts, at = [], 0
    while len(text) - at > size and (cut := _WORD_START.search(text, at + size)):
        parts.append(text[at:cut.start()])
        at = cut.end()
    return [*parts, text[at:]]


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's tokenizers; they live as long as the worker."""
    return Aligner(byte_file, piece_file)


def _data(values: pa.Array) -> memoryview:
    """The bytes of all values one after the other."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return memoryview(values.buffers()[2] or b"").cast("B")[offsets[0]:offsets[-1]]


def _bounds(lists: pa.Array, ends: np.ndarray) -> np.ndarray:
    """Bytes before each list, given where its tokens end."""
    return np.concatenate([[0], ends])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def _ends(tokens: pa.Array) -> np.ndarray:
    return pc.cumulative_sum(pc.binary_length(tokens)).to_numpy()


def align(texts: list[str], both: Aligner) -> dict[str, np.ndarray]:
    """Numbers of tokens and links per text, digests and texts of the groups, and the linked pairs.

    A pair is the first token's id times 2^32 plus the second one's.
    """
    first, second = both.encode(texts)
    expected = [b" " + x.encode() if x else b"" for x in texts]
    sides = [(x, both_bytes.take(x.flatten())) for x, both_bytes in
             ((first, both.first_bytes), (second, both.second_bytes))]
    same = np.array([bool(x) for x in expected], bool)
    for lists, tokens in sides:
        data, bounds = _data(tokens), _bounds(lists, _ends(tokens)).tolist()
        same &= [data[a:b] == x for a, b, x in zip(bounds, bounds[1:], expected)]
    if not same.all():
        empty = pa.array([[]], first.type)
        keep = pa.array(np.where(same, np.arange(len(texts)), len(texts)))
        first, second = (pa.concat_arrays([x, empty]).take(keep) for x in (first, second))
    ids = [x.flatten() for x in (first, second)]
    # Texts that both give back are equally long, so one running sum numbers the ends of all.
    ends = [_ends(table.take(x)) for table, x in zip((both.first_bytes, both.second_bytes), ids)]
    tables = [pa.table({"end": end, name: np.arange(len(end))}) for end, name in zip(ends, ("a", "b"))]
    links = tables[0].join(tables[1], "end", join_type="inner", use_threads=False).sort_by("end")
    a, b = links["a"].to_numpy(), links["b"].to_numpy()
    parents = pc.list_parent_indices(first).to_numpy()
    n_links = np.bincount(parents[a], minlength=len(texts))
    groups = _groups(both, ids, a, b)
    chars = np.concatenate([[0], _ends(groups)])
    tokens = np.concatenate([[0], np.cumsum(_sizes(first) + _sizes(second))])
    cuts, data = chars[tokens].tolist(), _data(groups)
    return {"n_a": _sizes(first), "n_b": _sizes(second), "n_links": n_links,
            "groups": [data[x:max(x, y - 1)] for x, y in zip(cuts, cuts[1:])],
            "pairs": (ids[0].to_numpy()[a].astype(np.int64) << 32) + ids[1].to_numpy()[b]}


def _sizes(lists: pa.Array) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


def _groups(both: Aligner, ids: list[pa.Array], a: np.ndarray, b: np.ndarray) -> pa.Array:
    """All ids in the order of their groups, each written with the mark that follows it."""
    marks = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    order = np.zeros_like(marks)
    # A group has its first tokens up to a link, then its second ones up to the same link.
    for own, other, last, mark, table in ((a, b, 0, 1, ids[0]), (b, a, 1, 2, ids[1])):
        steps = np.diff(np.concatenate([[-1], own]))
        before = np.concatenate([[-1], other])[last:last + len(own)] + 1
        at = np.arange(len(table)) + np.repeat(before, steps)
        order[at] = table.to_numpy()
        marks[at[own]] = mark
    return both.written.take(pa.array(order * len(SEPARATORS) + marks))


_CHUNK = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("groups", pa.binary()), ("links", pa.binary()),
    ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("code", pa.int32()), ("n", pa.int64())])))])
_CHUNK_SQL = ("chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, "
              "groups binary, links binary, pairs array<struct<pair: bigint, code: int, n: bigint>>")


def _chunk(number: int, rows: list[dict], pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A chunk's documents, their links written as numbers of pairs, and a row with these pairs."""
    links = pa.table({"pair": np.concatenate(pairs)})
    counts = links.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    codes = pc.index_in(links["pair"], value_set=counts["pair"].combine_chunks()) \
        .to_numpy().astype(np.int32)
    at = 0
    for row in rows:
        row["chunk"] = number
        row["links"] = codes[at:at + row["n_links"]].tobytes()
        at += row["n_links"]
    yield pa.RecordBatch.from_pylist(rows, schema=_CHUNK)
    own = pa.StructArray.from_arrays(
        [counts["pair"].combine_chunks(), pa.array(np.arange(len(counts)), pa.int32()),
         counts["count_all"].combine_chunks()], ["pair", "code", "n"])
    columns = [pa.nulls(1, t) for t in _CHUNK.types]
    columns[0] = pa.array([number])
    columns[-1] = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)
    yield pa.RecordBatch.from_arrays(columns, schema=_CHUNK)


def aligned_chunks(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                   groups: bool = False) -> DataFrame:
    """A stored table of aligned documents and, in rows of their own, of each chunk's pairs."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (byte_file or os.path.join(folder, BYTE_VOCABULARY),
             piece_file or os.path.join(folder, PIECE_VOCABULARY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = aligner(*files), TaskContext.get().partitionId() << 32
        rows, pairs, size = [], [], 0
        for part in (p for b in batches for p in text_slices(b, SLICE_BYTES)):
            texts = [x or "" for x in part.column("text").to_pylist()]
            found = align(texts, both)
            pairs.append(found["pairs"])
            rows += [{"doc_id": i, "n_a": a, "n_b": b, "n_links": n, "groups": bytes(g) if groups else None,
                      "groups_sha256": hashlib.sha256(g).hexdigest() if n else ""}
                     for i, a, b, n, g in zip(part.column("doc_id").to_pylist(), *(
                         found[c].tolist() for c in ("n_a", "n_b", "n_links")), found["groups"])]
            size += sum(map(len, texts))
            if size >= CHUNK_BYTES:
                yield from _chunk(number, rows, pairs)
                rows, pairs, size, number = [], [], 0, number + 1
        if rows:
            yield from _chunk(number, rows, pairs)

    return stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, _CHUNK_SQL), "aligned-chunks")


def pair_counts(chunks: DataFrame) -> DataFrame:
    """Links of each pair in the whole corpus: ``pair, count`` and ``best``.

    ``best`` tells that no other first token is linked more often to the second one.
    A second token has at most as many pairs as the first vocabulary has tokens.
    """
    second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return chunks.where("pairs is not null").select(F.inline("pairs")).groupBy("pair").agg(
        F.sum("n").alias("count")).withColumn("best", F.col("count") == F.max("count").over(second))


def token_pairs(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Which tokens stand for each other: ``a, b, count`` and ``best`` for all linked ids."""
    return pair_counts(aligned_chunks(docs, byte_file, piece_file)).select(
        F.shiftright("pair", 32).cast("int").alias("a"),
        F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b"), "count", "best")


_ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
            "count_sum bigint, groups_sha256 string, groups binary")


def align_documents(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                    groups: bool = True) -> DataFrame:
    """Per document: its tokens and groups, and how usual its links are in the corpus.

    ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links to the second
    token's most frequent partner), ``count_sum`` (corpus-wide counts of its links),
    ``groups_sha256`` and ``groups``, as in ``17,4|93;5|8,2``, NULL unless asked for.
    """
    def look_up(own: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(len(pairs) + 1, np.int64), np.zeros(len(pairs) + 1, np.int64)
        codes = pairs["code"].to_numpy()
        count[codes], best[codes] = pairs["count"].to_numpy(), pairs["best"].to_numpy().astype(np.int64)
        links = np.frombuffer(b"".join(own["links"].to_pylist()), np.int32)
        upto = np.concatenate([[0], np.cumsum(own["n_links"].to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[links])])[upto]) for x in (best, count)]
        return pa.table([own["doc_id"], own["n_a"], own["n_b"], own["n_links"], own["n_links"],
                         *map(pa.array, sums), own["groups_sha256"], own["groups"]],
                        names=[x.split()[0] for x in _ALIGNED.split(", ")])

    chunks = aligned_chunks(docs, byte_file, piece_file, groups)
    own = chunks.where("pairs is null").drop("pairs")
    pairs = chunks.where("pairs is not null").select(F.col("chunk").alias("of"), F.inline("pairs")).join(
        pair_counts(chunks), "pair").select("of", "code", "count", "best")
    # As many tasks as chunks, so that what a task reads doesn't grow with the corpus.
    parts = max(1, chunks.where("pairs is not null").count())
    return own.repartition(parts, "chunk").groupBy("chunk").cogroup(
        pairs.repartition(parts, "of").groupBy("of")).applyInArrow(look_up, _ALIGNED)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned tokens of the whole ``documents`` table."""
    return align_documents(documents(spark, tables_dir), groups=False).drop("groups")
