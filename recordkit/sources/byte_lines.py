"""A Spark data source for plain text files that knows where every line begins.

    spark.dataSource.register(LineFiles)
    spark.read.format("line_files").load("/data/texts")

One row per line: ``path, offset`` (bytes before the line), ``line`` and ``landed_at``
(when the file was last written). Only a line feed ends a line, so carriage returns
and form feeds stay in the text. Files are cut into parts of ``part_bytes``. A line
belongs to the part in which it begins, and its task reads on to its end, so the cuts
change no row. Small files share a task.

Files and folders whose names begin with a dot or an underscore are skipped, as
Spark's own readers do. Files are opened through Arrow's file systems: mounted folders, HDFS and the usual
object stores. With ``relative`` set, paths are those below the folder that was read,
as :func:`recordkit.sinks.write_line_files` was given them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PART_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20
SEPARATOR = "\n"
_SCHEMA = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("line", pa.string()),
                     ("landed_at", pa.timestamp("us", "UTC"))])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" in path or path.startswith("file:"):
        scheme, _, rest = path.partition(":")
        # A local path may hold characters that would have to be escaped in a URI.
        return (fs.LocalFileSystem(), "/" + rest.lstrip("/")) if scheme == "file" else fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def original_path(relative: str) -> str:
    """The path that a file below a folder of written lines stands for."""
    parts = relative.split("/")
    parts = parts[1:] if parts[0] == "%%" else ["", *parts]
    return "/".join("" if p == "%" else unquote(p) for p in parts)


@dataclass
class Part:
    """Bytes ``start`` to ``end`` of a file."""

    file: str
    path: str
    start: int
    end: int
    written: float


@dataclass
class Parts(InputPartition):
    """What one task reads."""

    root: str
    parts: list[Part]


class LineReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.roots = [x for x in options["path"].split(SEPARATOR) if x]
        self.size = int(options.get("part_bytes", PART_BYTES))
        self.relative = options.get("relative", "false").lower() == "true"

    def partitions(self) -> list[Parts]:
        found = []
        for root in self.roots:
            held, size = [], 0
            for part in self._parts(root):
                if held and size + part.end - part.start > self.size:
                    found.append(Parts(root, held))
                    held, size = [], 0
                held.append(part)
                size += part.end - part.start
            if held:
                found.append(Parts(root, held))
        return found or [Parts("", [])]

    def _parts(self, root: str) -> Iterator[Part]:
        system, folder = file_system(root.rstrip("/") or "/")
        info = system.get_file_info(folder)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(root)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(folder, recursive=True))
        for x in sorted((x for x in files if x.is_file), key=lambda x: x.path):
            below = x.path[len(folder):].lstrip("/")
            if any(name[:1] in (".", "_") for name in below.split("/")):
                continue
            path = original_path(below) if self.relative else x.path
            for start in range(0, x.size, self.size):
                yield Part(x.path, path, start, min(x.size, start + self.size), x.mtime.timestamp())

    def read(self, partition: Parts) -> Iterator[pa.RecordBatch]:
        if not partition.parts:
            return
        system, _ = file_system(partition.root)
        for part in partition.parts:
            with system.open_input_file(part.file) as stream:
                for offsets, lines in _lines(stream, part.start, part.end):
                    n = len(lines)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.path] * n), pa.array(offsets), lines,
                         pa.array(np.full(n, int(part.written * 1e6)), pa.int64()).cast(_SCHEMA.types[3])],
                        schema=_SCHEMA)


def _lines(stream: pa.NativeFile, start: int, end: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Offsets and texts of the lines that begin from ``start`` to before ``end``."""
    at = max(0, start - 1)  # a line begins at the start if a line feed stands before it
    stream.seek(at)
    rest, begun = b"", start == 0
    while at + len(rest) < end or rest:
        block = stream.read(BLOCK_BYTES)
        data = rest + block
        if not begun:
            cut = data.find(b"\n") + 1
            if not cut:
                if not block or at + len(data) >= end:
                    return
                at, rest = at + len(data), b""
                continue
            at, data, begun = at + cut, data[cut:], True
            if at >= end:
                return
        if not block and data:
            data += b"\n"  # the last line of a file may lack its end
        last = data.rfind(b"\n") + 1
        if last:
            values = np.frombuffer(data, np.uint8, last)
            ends = np.flatnonzero(values == 10)
            starts = np.concatenate([[0], ends[:-1] + 1])
            n = int(np.searchsorted(starts + at, end))
            if n:
                bounds = np.concatenate([[0], np.cumsum((ends - starts)[:n])]).astype(np.int32)
                text = values[:ends[n - 1] + 1]
                yield starts[:n] + at, pa.StringArray.from_buffers(
                    n, pa.py_buffer(bounds), pa.py_buffer(text[text != 10]))
            if n < len(ends):
                return
        at, rest = at + last, data[last:]
        if not block or at >= end:
            return


class LineFiles(DataSource):
    """Plain text files as a landing table with true byte offsets."""

    @classmethod
    def name(cls) -> str:
        return "line_files"

    def schema(self) -> str:
        return "path string, offset bigint, line string, landed_at timestamp"

    def reader(self, schema) -> LineReader:
        return LineReader(dict(self.options))


def read_line_files(spark: SparkSession, paths: str | Sequence[str], part_bytes: int = PART_BYTES,
                    relative: bool = False) -> DataFrame:
    """Text files, or folders of them, as ``path, offset, line, landed_at``."""
    spark.dataSource.register(LineFiles)
    return spark.read.format(LineFiles.name()).option("part_bytes", part_bytes).option(
        "relative", relative).load(paths if isinstance(paths, str) else SEPARATOR.join(paths))
