"""Landing tables: one row per text line as it arrived.

A landing table has the columns ``path`` (file the line came from),
``offset`` (byte offset of the line in that file), ``line`` (the text without
its line feed) and ``landed_at`` (arrival time, may be NULL). Whole blocks of
rows can be delivered twice; two rows with the same ``path`` and ``offset``
are copies of one line, so every job first reduces the table to distinct
positions with :func:`distinct_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordkit.sources.byte_lines import read_line_files

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), True),
])

LINE_KEY = ["path", "offset"]

# Marks an input path as plain text files.
TEXT = "text:"


def read_landing(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a landing table stored as Parquet (a file or a folder of files).

    A path that begins with ``text:`` names plain text files or folders of them
    instead. Their lines are distinct as they are.

    A table written by the copy-removal job keeps its ``copies`` column, which
    tells :func:`distinct_lines` that the rows are already distinct.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if all(p.startswith(TEXT) for p in paths):
        return read_line_files(spark, [p.removeprefix(TEXT) for p in paths]).withColumn(
            "copies", F.lit(1).cast("bigint"))
    df = spark.read.parquet(*paths)
    extra = ["copies"] if "copies" in df.columns else []
    return df.select("path", "offset", "line", "landed_at", *extra)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``(path, offset)``.

    Re-delivered copies are identical rows, so the line text is part of the
    grouping key and the earliest ``landed_at`` is kept. Grouping on keys
    alone (with no string-valued aggregate buffer) lets Spark use a hash
    aggregate with a map-side partial step: blocks delivered twice into one
    split are merged before the shuffle, and no sort is needed. The exchange
    is hashed on path and offset together, so one large file spreads over all
    partitions instead of landing in one task.
    """
    cols = lines.columns
    if "copies" in cols:
        # Output of the copy-removal job: already one row per line position.
        # Running that job once per landing batch and pointing every other
        # job at its output saves each job its own de-duplication shuffle.
        return lines.drop("copies")
    if "landed_at" not in cols:
        return lines.distinct()
    keys = [c for c in cols if c != "landed_at"]
    return lines.groupBy(*keys).agg(F.min("landed_at").alias("landed_at")).select(*cols)


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Distinct lines of landing table ``name`` (the usual job input)."""
    return distinct_lines(read_table(spark, tables_dir, name))


def delivered_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Rows of landing table ``name`` as delivered, copies included.

    For jobs whose result cannot depend on how often a line was delivered:
    maxima, minima, best row per group and sets of distinct values give the
    same answer with or without identical copies, so they skip the
    de-duplication shuffle.
    """
    df = read_table(spark, tables_dir, name)
    return df.drop("copies") if "copies" in df.columns else df
