"""Landing tables built from file contents."""

from __future__ import annotations

import datetime as dt

from recordkit.sources import LANDING_SCHEMA

LANDED = dt.datetime(2026, 1, 2, 3, 4, 5)


def landing(spark, files: dict[str, list[str]], landed_at=LANDED, repeat: int = 1):
    """A landing table from ``{path: [lines]}`` with true byte offsets.

    ``repeat`` delivers every row that many times, as a re-delivered block.
    """
    rows = []
    for path, lines in files.items():
        offset = 0
        for line in lines:
            rows.extend([(path, offset, line, landed_at)] * repeat)
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LANDING_SCHEMA)
