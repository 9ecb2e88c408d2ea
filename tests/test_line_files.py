"""Text files read with true byte offsets, however they are cut, and written under their names."""

from __future__ import annotations

import os

import pytest

from recordkit.sinks import write_line_files
from recordkit.sinks.files import relative_file
from recordkit.sources import byte_lines, read_landing, read_line_files

# Made up: separators that end no line, blank lines, long lines and a file without a last line feed.
FILES = {
    "a.txt": "one\ntwo\r\n\n\x0cthr\x85ee é\n" + "x" * 5000 + "\nlast",
    "deep/er/b c#%20.log": "\n\n数据 天气\n", "empty": "", "_SUCCESS": "no line\n", "deep/.hidden": "no line\n",
}


def lines_of(text: str) -> list[tuple[int, str]]:
    found, at = [], 0
    for line in text.removesuffix("\n").split("\n") if text else []:
        found.append((at, line))
        at += len(line.encode()) + 1
    return found


@pytest.mark.parametrize("size", [1, 3, 7, 64, 4999, 1 << 20])
@pytest.mark.parametrize("block", [5, 1 << 20])
def test_offsets_dont_depend_on_the_cuts(spark, workdir, monkeypatch, size, block):
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{workdir}/{name}"), exist_ok=True)
        with open(f"{workdir}/{name}", "w", newline="") as f:
            f.write(text)
    monkeypatch.setattr(byte_lines, "BLOCK_BYTES", block)
    reader = byte_lines.LineReader({"path": workdir, "part_bytes": str(size)})
    found = [(r["path"], r["offset"], r["line"]) for part in reader.partitions()
             for batch in reader.read(part) for r in batch.to_pylist()]
    want = [(f"{workdir}/{name}", at, line) for name in sorted(FILES) if "_" not in name and "hidden" not in name
            for at, line in lines_of(FILES[name])]
    assert sorted(found) == sorted(want)
    if size == 4999:
        rows = read_line_files(spark, f"file://{workdir}", part_bytes=size).drop("landed_at").collect()
        assert sorted(map(tuple, rows)) == sorted(want)
        assert read_landing(spark, f"text:{workdir}/a.txt").count() == 6


def test_files_are_written_in_order_under_their_names(spark, workdir):
    paths = ["/data/x y.txt", "data/x y.txt", "//data//é%41.txt", "/data/.dot/_under", "plain", "/d/../e\n"]
    rows = [(p, 10 * k, f"{len(p)} line {k}\r") for p in paths for k in range(20)]
    table = spark.createDataFrame(rows, "path string, offset long, line string").repartition(5)
    written = {r.path: r for r in write_line_files(table, workdir).collect()}
    assert len({relative_file(p) for p in paths}) == len(paths) and set(written) == set(paths)
    with open(f"{workdir}/data/x y.txt", newline="") as f:
        assert f.read() == "".join(f"{len(paths[0])} line {k}\r\n" for k in range(20))
    back = read_line_files(spark, workdir, relative=True).orderBy("path", "offset").select("path", "line").collect()
    assert [tuple(r) for r in back] == sorted(((p, line) for p, _, line in rows), key=lambda r: r[0])
    assert sum(r.bytes for r in written.values()) == sum(len(line.encode()) + 1 for *_, line in rows)


def test_lines_delivered_twice_are_written_once(spark, workdir):
    rows = [(f"/made/up/{k % 3}.txt", 10 * k, f"line {k} é" * (k % 2)) for k in range(300)]
    table = spark.createDataFrame(rows + rows[:120], "path string, offset long, line string").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # files go on from batch to batch
    try:
        written = {r.path: r for r in write_line_files(table, workdir).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for path in {r[0] for r in rows}:
        want = "".join(f"{line}\n" for p, _, line in rows if p == path).encode()
        with open(written[path].file, "rb") as file:
            assert file.read() == want
        assert (written[path].lines, written[path].bytes) == (100, len(want))
