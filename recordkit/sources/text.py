"""Readers that turn text lines into typed records.

Each reader works on any DataFrame with a string ``line`` column (a landing
table or raw text files read by :func:`read_text_files`), so parsing is a
projection that Spark fuses into the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordkit.functions import text


def read_text_files(spark: SparkSession, paths: str | Sequence[str],
                    path_glob: str | None = None) -> DataFrame:
    """Raw text files as a landing table: ``path, offset, line, landed_at``.

    ``path`` is the full file path and ``landed_at`` the file's modification
    time. Text files carry no line numbers, so ``offset`` is a key that is
    unique per line and increases with the line's position within its file
    (the split's start byte plus the row's index inside the split); it is an
    ordering key rather than a byte offset.
    """
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = reader.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    # Within one split the row ids are consecutive, so the distance to the
    # split's first id is the row's index in that split; adding it to the
    # split's start byte keeps keys unique and ordered within a file because a
    # split of n bytes holds at most n line starts.
    first_id = F.min("row_id").over(Window.partitionBy("path", "block_start"))
    return raw.select(
        "path",
        (F.col("block_start") + F.col("row_id") - first_id).alias("offset"),
        "line", "landed_at")


def ingest_files(spark: SparkSession, paths: str | Sequence[str],
                 path_regex: str = "^.*txt$", recursive: bool = True) -> DataFrame:
    """Files under ``paths`` whose whole path matches ``path_regex``, loaded in parallel.

    Returns ``path, modified, length, content`` (content as bytes), one row per
    file; the match is on the full path, so ``.TXT`` and ``.txt.bak`` do not
    match the default pattern while a name ending in ``txt`` without a dot does.
    Writing the result with ``write.parquet`` replaces a one-file-at-a-time
    upload loop with one distributed job.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
             .load(paths))
    return (files.where(F.col("path").rlike(f"^(?:{path_regex})$"))
            .select("path", F.col("modificationTime").alias("modified"), "length", "content"))


def fields_of(lines: DataFrame, names: Sequence[str], *, line_col: str = "line",
              separator: str | None = None, literal: str | None = None) -> DataFrame:
    """Add a ``parts`` array and one string column per name (NULL if absent)."""
    if literal is not None:
        parts = text.split_literal(line_col, literal)
    elif separator is not None:
        parts = text.split_fields(line_col, separator)
    else:
        parts = text.split_fields(line_col)
    out = lines.withColumn("parts", parts)
    for i, name in enumerate(names, start=1):
        out = out.withColumn(name, text.field(F.col("parts"), i))
    return out


def read_delimited(lines: DataFrame, names: Sequence[str], *, exactly: int | None = None,
                   at_least: int | None = None, separator: str | None = None,
                   literal: str | None = None, keep: Sequence[str] = ("path", "offset")
                   ) -> DataFrame:
    """Split lines into named string fields and keep those of the right width.

    ``exactly`` or ``at_least`` bound the number of fields (after trailing
    separators are dropped); rows outside the bound are removed.
    """
    df = fields_of(lines, names, separator=separator, literal=literal)
    n = F.size("parts")
    if exactly is not None:
        df = df.where(n == exactly)
    if at_least is not None:
        df = df.where(n >= at_least)
    return df.select(*keep, "line", *names)


def read_key_value(lines: DataFrame, separator: str = ",", key: str = "key",
                   value: str = "value", line_col: str = "line") -> DataFrame:
    """Cut each line at the first ``separator``.

    The key is the text before it, the value the rest (which may contain more
    separators); a line without the separator has an empty value.
    """
    parts = F.split(F.col(line_col), _quote(separator), 2)
    return lines.withColumn(key, F.get(parts, 0)).withColumn(
        value, F.coalesce(F.get(parts, 1), F.lit("")))


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


@dataclass(frozen=True)
class Slice:
    """A fixed-width field: 1-based ``start`` and ``length`` characters."""
    name: str
    start: int
    length: int


def slice_col(line: Column, s: Slice) -> Column:
    """The trimmed slice, or NULL when the line is too short to hold it."""
    complete = F.char_length(line) >= s.start + s.length - 1
    return F.when(complete, F.trim(F.substring(line, s.start, s.length)))


def read_fixed_width(lines: DataFrame, line_slices: Sequence[Slice],
                     name_slices: Sequence[Slice] = (), line_col: str = "line",
                     path_col: str = "path") -> DataFrame:
    """Add one trimmed string column per slice of the line or of the file name."""
    out = lines
    for s in line_slices:
        out = out.withColumn(s.name, slice_col(F.col(line_col), s))
    name = text.file_name(path_col)
    for s in name_slices:
        out = out.withColumn(s.name, F.substring(name, s.start, s.length))
    return out


def read_tagged(sources: dict[str, DataFrame]) -> DataFrame:
    """Union several already-parsed inputs, tagging each row with its source."""
    frames = [df.withColumn("source", F.lit(tag)) for tag, df in sources.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
