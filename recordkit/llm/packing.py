"""Pack documents into training sequences without padding and without mixing documents.

Each document's tokens are cut into pieces whose lengths are powers of two: as
many of the greatest length as fit, then the binary digits of the rest. Every
piece is a sequence of its own. Pieces of one length form a bucket, from which
batches of equal shape are drawn, so nothing is padded and no sequence crosses
documents. The work is one pass over the documents, without a shuffle.

Defined cases: a NULL or blank text is its end token alone; repeated rows are
packed one by one; an empty table gives an empty result. Further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.common import documents
from recordkit.llm.tokens import encoded, tokenizer_path

MAX_LENGTH = 4096
END_ID = 2
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, tokens binary"


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """``n`` as powers of two up to ``longest``, itself one, greatest first."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID,
         longest: int = MAX_LENGTH) -> DataFrame:
    """One row per sequence.

    ``doc_id, start`` (the document's tokens before it), ``length`` (its bucket),
    ``doc_tokens``, ``tokens`` (unsigned little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (0: a sequence holds one piece).
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, bounds in encoded(batches, path, end_id):
            pieces = [piece_lengths(n, longest) for n in np.diff(bounds).tolist()]
            lengths = np.array([x for p in pieces for x in p], np.int64)
            row = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
            ends = np.cumsum(lengths)
            tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [
                None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32)),
                pa.py_buffer(ids.astype("<u4", copy=False))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(ends - lengths - bounds[row]),
                 pa.array(lengths), pa.array(np.diff(bounds)[row]), tokens],
                names=["doc_id", "start", "length", "doc_tokens", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the packed ``documents`` table, with a checksum of its tokens."""
    return pack(documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
