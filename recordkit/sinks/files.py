"""Write landing tables back as the plain text files that they came from."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from recordkit.sources.byte_lines import file_system

WRITTEN = "path string, file string, lines bigint, bytes bigint"
# Files that a task reports at once.
REPORTED = 1000


def _name(part: str) -> str:
    """``part`` of a path as a file name that readers neither skip nor misread."""
    if not part:
        return "%"
    first = f"%{ord(part[0]):02X}" if part[0] in "._" else ""
    return first + "".join(quote(c) if c == "%" or ord(c) < 32 else c for c in part[bool(first):])


def relative_file(path: str) -> str:
    """Where the lines of ``path`` are written below the output folder.

    Folder and file names stay as they are, apart from per cent signs, control
    characters and leading dots and underscores, which are escaped.
    :func:`recordkit.sources.byte_lines.original_path` finds the path again.
    """
    first, *rest = path.split("/")
    return "/".join(map(_name, rest)) if rest and not first else "/".join(["%%", *map(_name, [first, *rest])])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Neighbouring lines of one path: the path, how many they are, and the bytes to write for them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column("path").dictionary_encode()
        files = pc.fill_null(paths.indices, -1).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]
        end, nothing = (pa.scalar(x, pa.large_binary()) for x in (b"\n", b""))
        ended = pc.binary_join_element_wise(batch.column("line").cast(pa.large_binary()), nothing, end)
        bounds, data = np.frombuffer(ended.buffers()[1], np.int64), ended.buffers()[2]
        for a, b in pairwise(cuts):
            yield paths[a].as_py(), b - a, data.slice(int(bounds[a]), int(bounds[b] - bounds[a]))


def write_line_files(lines: DataFrame, output: str) -> DataFrame:
    """Write one text file per path below ``output``; returns ``path, file, lines, bytes``.

    ``lines`` has ``path, offset, line``; copies of a row are written once. A file holds
    its lines in the order of their offsets, each followed by a line feed. Files are written at
    the same time, each by one task that never holds more than a batch of lines, and
    get their names only when they are complete, so a task that is run again does no
    harm. The rows must be read for the files to be written. No path may be a folder of
    another one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(output.rstrip("/"))
        written = []
        for path, own in groupby(_runs(batches), key=lambda r: r[0]):
            file = f"{folder}/{relative_file(path)}"
            system.create_dir(posixpath.dirname(file), recursive=True)
            unfinished = f"{posixpath.dirname(file)}/.{uuid.uuid4().hex}"
            n = size = 0
            with system.open_output_stream(unfinished) as stream:
                for _, count, data in own:
                    stream.write(data)
                    n, size = n + count, size + data.size
            system.move(unfinished, file)
            written.append({"path": path, "file": file, "lines": n, "bytes": size})
            if len(written) == REPORTED:
                yield pa.RecordBatch.from_pylist(written)
                written = []
        if written:
            yield pa.RecordBatch.from_pylist(written)

    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Copies have the same path, so they meet in the task that writes their file.
    return lines.select("path", "offset", "line").repartition(parts, "path").distinct().sortWithinPartitions(
        "path", "offset").select("path", "line").mapInArrow(run, WRITTEN)
