"""Write token ids as flat binary files that training jobs map into memory.

A folder of token files holds, for every shard ``NNNNN``:

- ``tokens-NNNNN.bin``: the ids of its documents, one after the other, as
  unsigned little-endian integers of 16 bits, or 32 for large vocabularies;
- ``offsets-NNNNN.bin``: one more 64-bit offset than there are documents, each
  where a document begins in the shard; ``doc_ids-NNNNN.bin``: their ids;

and a small table ``shards`` with each shard's documents, tokens and ``base``,
the tokens of all shards before it: the prefix sum of their sizes. A document
begins at its shard's base plus its offset in the shard.

Shards follow each other in ascending ``doc_id`` order. Every task writes its
own shard under a temporary name and renames it when it is complete, so a
repeated task replaces its own files. Mapping needs a folder that every machine
reaches as a path.

Defined cases: a NULL or blank text has its end token only; a NULL ``doc_id``
comes first; repeated rows are written each; an empty table gives empty shards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.llm.common import documents
from recordkit.llm.tokens import encoded, encoder, tokenizer_path
from recordkit.session import scratch_path

END_ID = 1
NO_ID = -(2 ** 63)
PARTS = ("tokens", "offsets", "doc_ids")


def mounted_path(path: str) -> str:
    """``path`` as a plain file path; an error if it is in a store that can't be mapped."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory and need a mounted folder, not {path}")
    return unquote(url.path) if url.scheme else path


def _file(folder: str, part: str, shard: int) -> str:
    return os.path.join(folder, f"{part}-{shard:05d}.bin")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None,
                      end_id: int = END_ID) -> DataFrame:
    """Write the token files of ``docs`` to the new folder ``folder``; returns ``shards``."""
    spark, path, to = docs.sparkSession, tokenizer_path(tokenizer), mounted_path(folder)
    os.makedirs(to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard, mark = task.partitionId(), f".{task.taskAttemptId()}.part"
        kind = "<u2" if encoder(path).vocabulary <= 1 << 16 else "<u4"
        n_docs = n_tokens = 0
        names = [_file(to, part, shard) for part in PARTS]
        files = [open(x + mark, "wb") for x in names]
        try:
            np.zeros(1, "<i8").tofile(files[1])
            for part, ids, bounds in encoded(batches, path, end_id):
                ids.astype(kind).tofile(files[0])
                (bounds[1:] + n_tokens).astype("<i8").tofile(files[1])
                part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False) \
                    .astype("<i8").tofile(files[2])
                n_docs, n_tokens = n_docs + part.num_rows, n_tokens + len(ids)
            for file in files:
                file.close()
            for name in names:
                os.replace(name + mark, name)
        finally:
            for file in files:
                file.close()
                if os.path.exists(file.name):
                    os.remove(file.name)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "n_docs": [n_docs],
                                          "n_tokens": [n_tokens], "width": [int(kind[2])]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    sizes = docs.select("doc_id", "text").repartitionByRange(parts, *order) \
        .sortWithinPartitions(*order).mapInArrow(
            write, "shard bigint, n_docs bigint, n_tokens bigint, width bigint")
    sizes.write.parquet(f"{folder}/sizes")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{folder}/sizes").withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def map_shard(folder: str, shard: int, width: int, n_docs: int, n_tokens: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's token ids, document offsets and document ids, mapped into memory."""
    kinds = zip(PARTS, (f"<u{width}", "<i8", "<i8"), (n_tokens, n_docs + 1, n_docs))
    return tuple(np.memmap(_file(folder, part, shard), kind, "r") if n else np.zeros(0, kind)
                 for part, kind, n in kinds)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id, start, n_tokens, ids_crc32``, read from the files.

    ``start`` counts the tokens of all documents before it; the checksum is that
    of its ids as unsigned little-endian 32-bit integers.
    """
    at = mounted_path(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            ids, offsets, doc_ids = map_shard(at, row["shard"], row["width"], row["n_docs"],
                                              row["n_tokens"])
            for k in range(0, row["n_docs"], 10_000):
                o = offsets[k:min(k + 10_000, row["n_docs"]) + 1]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(o, o[1:])]
                d = np.array(doc_ids[k:k + 10_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(d, mask=d == NO_ID), pa.array(o[:-1] + row["base"]),
                     pa.array(np.diff(o)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(f"{folder}/shards")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(parts).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read them back."""
    folder = scratch_path(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder)
    return read_token_files(spark, folder)
