"""Near-duplicates by SimHash, found through balls of half the radius.

Every text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of
its shingles. Two fingerprints that differ in at most ``2r`` bits have a value
within ``r`` bits of both. So each distinct fingerprint emits all its variants
within ``r`` bits, equal variants meet in one group, and every colliding pair
is verified. A group holds at most as many fingerprints as there are variants
of one value (65 for a distance of 2), however many documents there are,
because equal fingerprints are merged first. In each group all fingerprints are
linked to the smallest; chains of links are then followed to connected groups.

Defined cases: ASCII letters count in lower case; a text with fewer words than
a shingle is one shingle; NULL and blank texts have fingerprint 0 and are linked
like any other; a component is named after its smallest ``doc_id``; rows without
a ``doc_id`` take part, and a component of only such rows has a NULL name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.common import ROW, documents, numbered, settled, stored, without_rows
from recordkit.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Shingle hashes whose bits are counted at once; bounds the memory of very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text; 0 without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[k:] for k in range(words))) if len(parts) > words else [parts]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(x), SEED) for x in shingles), np.dtype(">u8"))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start:start + BLOCK]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(row, doc_id, fingerprint)`` per document; the 64 bits are held in a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py() or b"", words)
                               for x in batch.column("text").cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(values.view(np.int64))],
                names=["row", "doc_id", "fingerprint"])

    return numbered(docs).select(F.col(ROW).alias("row"), "doc_id", "text").mapInArrow(
        run, "row bigint, doc_id bigint, fingerprint bigint")


def ball(radius: int) -> list[int]:
    """Bit masks with at most ``radius`` of 64 bits set, as signed longs."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1)
             for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that connect all within ``max_distance``.

    Each group of equal variants yields links to its smallest member. For an
    even distance all members of a group are near each other; the check keeps
    only true pairs for odd ones, where a group's members are compared in pairs.
    """
    radius = (max_distance + 1) // 2
    # Every fingerprint becomes 65 rows or more, so few small partitions would make few large tasks.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.select("fingerprint").distinct().repartition(parts).select(
        "fingerprint", F.explode(F.array(*[F.lit(m) for m in ball(radius)])).alias("mask")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    groups = variants.groupBy("variant").agg(F.collect_list("fingerprint").alias("near")) \
        .where(F.size("near") > 1)
    if max_distance % 2 == 0:
        first = F.array(F.array_min("near"))
    else:
        first = F.col("near")
    pairs = groups.select("near", F.explode(first).alias("a")).select("a", F.explode("near").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return pairs.where((F.col("a") < F.col("b")) & near).distinct()


def _components(docs: DataFrame, words: int, max_distance: int) -> DataFrame:
    """``(row, doc_id, fingerprint, group)``; ``group`` is the component's smallest fingerprint."""
    prints = stored(fingerprints(docs, words), "fingerprints")
    groups = connected_components(stored(links(prints, max_distance), "fingerprint-links"),
                                  "a", "b", "fingerprint", "group")
    return prints.join(stored(groups, "fingerprint-groups"), "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint"))


def near_duplicate_components(docs: DataFrame, words: int = SHINGLE_WORDS,
                              max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: ``doc_id, fingerprint, component_id``."""
    rows = _components(docs, words, max_distance)
    names = stored(rows.groupBy("group").agg(F.min("doc_id").alias("component_id")),
                   "component-names")
    return rows.join(names, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every component, the one with the smallest ``doc_id``."""
    docs = settled(docs)
    rows = _components(docs, words, max_distance)
    order = F.struct(F.coalesce("doc_id", F.lit(2 ** 63 - 1)), F.col("row"))
    best = rows.groupBy("group").agg(F.min_by("row", order).alias("keep"), F.count("*").alias("n"))
    gone = rows.join(stored(best.where("n > 1"), "component-keepers"), "group").where("row <> keep")
    return without_rows(docs, gone.select("row"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(documents(spark, tables_dir))
