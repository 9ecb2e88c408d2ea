"""Exact de-duplication through an index of live digests with cuckoo filters.

Texts are equal when they are the same after removing ASCII white space. Their
SHA-256 digests are dealt over buckets. Every bucket keeps a cuckoo filter in
front of its stored keys: a digest that the filter does not know is new; one
that it may know is verified against the bucket's keys. Digests can be taken
out again when their last document is deleted. A filter that overflows is
rebuilt at twice the size from the stored keys.

The index is built in two steps with the same structure: each task first folds
its own documents into an index, then one row per distinct digest and task goes
to the digest's bucket. A group of copies, however large, reaches its bucket as
at most one row per task.

Defined cases: NULL equals the empty text; of equal texts the one with the most
characters stays, then the one with the smallest ``doc_id`` (NULL last), then
the first row; so of repeated rows one stays; an empty table gives an empty
result. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.common import BLANKS, ROW, documents, numbered, settled, stored, without_rows

_BLANK_BYTES = BLANKS.encode()
SLOTS = 4
MAX_KICKS = 200
NO_ID = 2 ** 63 - 1


class CuckooFilter:
    """Approximate set of digests with deletion: 16-bit prints, two buckets of four slots."""

    def __init__(self, capacity: int = 1024):
        self.n = 1 << max(1, int(np.ceil(np.log2(max(capacity, 8) / SLOTS / 0.9))))
        self.slots: list[list[int]] = [[] for _ in range(self.n)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        print_ = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:10], "big") & (self.n - 1)
        return print_, first, self._other(first, print_)

    def _other(self, place: int, print_: int) -> int:
        return place ^ ((print_ * 0x5BD1E995) & (self.n - 1))

    def may_contain(self, digest: bytes) -> bool:
        print_, a, b = self._places(digest)
        return print_ in self.slots[a] or print_ in self.slots[b]

    def insert(self, digest: bytes) -> bool:
        """Add a digest; False when no place is left, and the filter must be rebuilt."""
        print_, a, b = self._places(digest)
        for place in (a, b):
            if len(self.slots[place]) < SLOTS:
                self.slots[place].append(print_)
                return True
        for kick in range(MAX_KICKS):
            slot = self.slots[b]
            slot.append(print_)
            print_ = slot.pop(kick % SLOTS)
            b = self._other(b, print_)
            if len(self.slots[b]) < SLOTS:
                self.slots[b].append(print_)
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Take out a digest that was inserted."""
        print_, a, b = self._places(digest)
        self.slots[a if print_ in self.slots[a] else b].remove(print_)


class DigestIndex:
    """Live digests of one bucket: a cuckoo filter before the stored keys.

    A key holds ``(length, -doc_id, -row)`` of its best document, the longest
    text, then the smallest id, then the first row, and the count of documents.
    """

    def __init__(self, capacity: int = 1024):
        self.keys: dict[bytes, tuple[tuple[int, int, int], int]] = {}
        self.filter = CuckooFilter(capacity)

    def insert(self, digest: bytes, best: tuple[int, int, int], count: int = 1) -> bool:
        """Add documents with this digest; True when it was new."""
        if self.filter.may_contain(digest) and (key := self.keys.get(digest)) is not None:
            self.keys[digest] = max(best, key[0]), key[1] + count
            return False
        self.keys[digest] = best, count
        if not self.filter.insert(digest):
            self._resize()
        return True

    def delete(self, digest: bytes, count: int = 1) -> bool:
        """Take out documents with this digest; True when none is left."""
        if not self.filter.may_contain(digest) or digest not in self.keys:
            return False
        best, live = self.keys[digest]
        if live > count:
            self.keys[digest] = best, live - count
            return False
        del self.keys[digest]
        self.filter.delete(digest)
        return True

    def _resize(self) -> None:
        size = 2 * self.filter.n * SLOTS
        while True:
            self.filter = CuckooFilter(size)
            if all(self.filter.insert(digest) for digest in self.keys):
                return
            size *= 2

    def rows(self) -> pa.RecordBatch:
        """The stored keys as rows of :data:`_KEYS`."""
        best = np.array([v[0] for v in self.keys.values()], np.int64).reshape(-1, 3)
        counts = np.array([v[1] for v in self.keys.values()], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.keys.keys(), pa.binary()), pa.array(best[:, 0].copy()),
             pa.array(-best[:, 1]), pa.array(-best[:, 2]), pa.array(counts)], names=_NAMES)


_NAMES = ["digest", "length", "doc_id", "row", "n"]
_KEYS = "digest binary, length bigint, doc_id bigint, row bigint, n bigint"
# Keys that a task gathers before it passes them on.
TASK_KEYS = 200_000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256((x.as_py() or b"").translate(None, _BLANK_BYTES)).digest()
                 for x in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.binary()), batch.column("length"), batch.column("doc_id"),
             batch.column("row"), pa.array(np.ones(len(found), np.int64))], names=_NAMES)


def _fold(limit: int | None):
    """Fold digest rows into an index; pass its keys on at the end and at ``limit`` keys."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            for digest, length, doc_id, row, n in zip(*(c.to_pylist() for c in batch.columns)):
                index.insert(digest, (length, -(NO_ID if doc_id is None else doc_id), -row), n)
            if limit and len(index.keys) >= limit:
                yield index.rows()
                index = DigestIndex()
        if index.keys:
            yield index.rows()
    return fold


def text_digests(docs: DataFrame) -> DataFrame:
    """``(digest, length, doc_id, row, n = 1)`` per document; length counts all characters."""
    return numbered(docs).select(
        "doc_id", "text", F.col(ROW).alias("row"),
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("length")
    ).mapInArrow(_digests, _KEYS)


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: its best document's ``length`` and ``doc_id``, and ``n``.

    The shuffle deals digests over as many buckets as there are partitions; a
    bucket's index holds 80 bytes or so per distinct text.
    """
    parts = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (digests.mapInArrow(_fold(TASK_KEYS), _KEYS).repartition(parts, "digest")
            .mapInArrow(_fold(None), _KEYS))


def _with_groups(docs: DataFrame) -> DataFrame:
    """Digest rows with their group's ``keep_id``, ``keep_row`` and ``size``, NULL if alone."""
    digests = stored(text_digests(docs), "digests").drop("n")
    groups = digest_groups(digests.withColumn("n", F.lit(1).cast("bigint"))).where("n > 1").select(
        "digest", F.nullif("doc_id", F.lit(NO_ID)).alias("keep_id"), F.col("row").alias("keep_row"),
        F.col("n").alias("size"))
    return digests.join(stored(groups, "digest-groups"), "digest", "left")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    alone = F.col("size").isNull()
    return _with_groups(docs).select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, same columns."""
    docs = settled(docs)
    return without_rows(docs, _with_groups(docs).where("row <> keep_row").select("row"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return duplicate_groups(documents(spark, tables_dir))
