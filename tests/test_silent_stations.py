"""Alerts for silent stations against a plain loop over all landings, with restarts and copies."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from recordkit.streaming import silence

START = dt.datetime(2026, 1, 1)
WEEK = dt.timedelta(days=7)


def silences(rows: list[tuple]) -> set[tuple]:
    heard, clock = defaultdict(set), max(r[3] for r in rows if r[3])
    for path, _, line, at in rows:
        fields = line.split()
        station = path.split("/")[-1][5:10] if "30yr" in path else fields[0] if len(fields) == 3 else None
        if at and station:
            heard[station].add(at)
    found = set()
    for station, times in heard.items():
        times = sorted(times)
        found |= {(station, a, b) for a, b in zip(times, times[1:]) if b - a > WEEK}
        if clock - times[-1] > WEEK:
            found.add((station, times[-1], None))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_one_alert_per_silence_whatever_the_restarts(spark, workdir, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(150):
        at = START + dt.timedelta(hours=6 * rng.randrange(240))
        if rng.random() < 0.5:
            rows.append((f"/w/30yr_{rng.choice(['11111', '22222', '33333'])}.dat", k, "", at))
        else:
            rows.append(("/r/Temperature-1.txt", k, rng.choice(
                ["44444 2020010100 5", "11111 2020010100 5", "55555 short", "66666 2020010100 1"]), at))
    rows += [("/w/30yr_77777.dat", 999, "x", START), ("/w/30yr_88888.dat", 1000, "x", None),
             ("/w/30yr_99999.dat", 1001, "x", START + dt.timedelta(days=53))]
    rows.sort(key=lambda r: r[3] or START)
    for a in range(0, len(rows), 40):
        part = rows[a:a + 40] + rows[max(0, a - 15):a]  # the last lines are delivered again
        for table, mark in ((silence.WEATHER, "/w/"), (silence.READINGS, "/r/")):
            spark.createDataFrame([r for r in part if r[0].startswith(mark)],
                                  "path string, offset long, line string, landed_at timestamp").write.mode(
                "append").parquet(f"{workdir}/landing/{table}")
        for _ in range(2):
            silence.update_silent_stations(spark, f"{workdir}/landing", f"{workdir}/state")
        found = [tuple(r) for r in silence.silent_stations_table(spark, f"{workdir}/state").collect()]
        assert set(found) == silences(rows[:a + 40]) and len(found) == len(set(found))
    written = spark.read.parquet(f"{workdir}/state/alerts").where("resumed_at is null")
    assert written.count() == written.select("station", "last_heard").distinct().count() > 0
