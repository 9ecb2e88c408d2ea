"""Strict number forms, key sets, graph limits, text inputs and late deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from landing_rows import landing
from recordkit.launcher import run_job
from recordkit.operators import graph
from recordkit.plans import citations, corpus, landing as feeds, people, weather
from recordkit.streaming import jobs


def rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def reading(hour, temp):
    return f"2025 01 {hour // 24 + 1:02d} {hour % 24:02d} {temp:5d}" + "   100" * 7


def test_a_carriage_return_is_not_part_of_a_number(spark):
    scores = landing(spark, {"/s/a.txt": ["a<tab>20<tab>male<tab>5\r", "a<tab>20<tab>male<tab>3000000000"]})
    assert [r.reason for r in people.parse_scores(scores).orderBy("offset").collect()] == ["score", None]
    assert rows(citations.valid_pairs(landing(spark, {"/c/a.txt": ["1,2\r", "3, 4"]}))) == [(3, 4)]


def test_a_round_limit_is_an_error_and_no_graph_gives_no_ranks(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(15)], "a long, b long")
    target = spark.createDataFrame([(15,)], "t long")
    assert rows(graph.hops_to_target(chain, "a", "b", target)) == sorted(
        ((k, 15 - k) for k in range(16)), key=repr)
    with pytest.raises(RuntimeError):
        graph.hops_to_target(chain, "a", "b", target, max_rounds=2)
    with pytest.raises(RuntimeError):
        graph.connected_components(chain, "a", "b", max_rounds=1)
    assert graph.pagerank(chain.where("a < 0"), "a", "b").count() == 0


def test_jobs_run_on_plain_text_files(spark, workdir):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    with open(f"{folder}/30yr_00001.dat", "w", newline="") as f:
        f.write(reading(0, 10) + "\n" + reading(1, 21) + "\r\n")
    with open(f"{folder}/keys.txt", "w") as f:
        f.write("00001\n")
    with open(f"{folder}/Station.txt", "w") as f:
        f.write("00001 A N\n00002 B S\n")
    with open(f"{folder}/Temperature.txt", "w") as f:
        f.write("00001 2025010100 5\n00002 2025010100 6\n")
    run_job(spark, "station_temperature_mean", [f"text:{folder}/30yr_00001.dat"], f"{workdir}/mean")
    assert [r.value for r in spark.read.text(f"{workdir}/mean").collect()] == ["00001\t15"]
    run_job(spark, "word_count", [f"text:{folder}/Station.txt"], f"{workdir}/words")
    assert spark.read.text(f"{workdir}/words").count() == 6
    run_job(spark, "station_join", [f"text:{folder}/Station.txt", f"text:{folder}/Temperature.txt"],
            f"{workdir}/join", kind="prefiltered", keys_file=f"{folder}/keys.txt")
    assert [r.value for r in spark.read.text(f"{workdir}/join").collect()] == ["00001\tA\tN\t2025010100\t5"]
    run_job(spark, "ingest_files", [folder], f"{workdir}/files")
    assert spark.read.parquet(f"{workdir}/files").count() == 3


def test_late_and_repeated_deliveries_count_once(spark, workdir):
    source, state = f"{workdir}/in", f"{workdir}/state"
    hourly = f"{workdir}/hourly"
    new, old = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 1, 1, 6)
    undated = landing(spark, {"/c/n.txt": ["n"]}, landed_at=None)
    for batch in (landing(spark, {"/c/a.txt": ["a"]}, landed_at=new).unionByName(undated),
                  landing(spark, {"/c/b.txt": ["b"]}, landed_at=old).unionByName(undated)):
        batch.write.mode("append").parquet(source)
        jobs.update_word_totals(spark, source, state)
        jobs.update_hourly_word_counts(spark, source, hourly)
    assert rows(jobs.word_totals_table(spark, state), "word", "count") == [("a", 1), ("b", 1), ("n", 1)]
    assert rows(jobs.hourly_word_counts_table(spark, hourly), "word", "count") == [("a", 1), ("b", 1)]


def test_a_grown_file_is_brought_up_to_date(spark, workdir):
    source, state = f"{workdir}/in", f"{workdir}/state"
    whole = landing(spark, {"/c/feed.txt": ["one", "two", "three"]})
    for part in (whole.where("line <> 'two'"), whole):
        part.write.mode("append").parquet(source)
        jobs.ingest_new_files(spark, source, state)
    assert rows(jobs.ingested_files_table(spark, state), "content") == [("one\ntwo\nthree\n",)]


def test_gaps_anomalies_and_latest_readings(spark, workdir):
    lines = [reading(0, 10), reading(1, -9999), reading(2, 10), reading(6, 10), "short",
             "2024 12 31 20    10" + "   100" * 7]
    table = landing(spark, {"/w/30yr_00001.dat": lines}, repeat=2)
    gaps = weather.temperature_gaps(weather.timed_temperatures(table))
    assert rows(gaps, "gap_start", "missing_hours") == sorted([
        (dt.datetime(2025, 1, 1, 1), 1), (dt.datetime(2025, 1, 1, 3), 3),
        (dt.datetime(2024, 12, 31, 21), 3)], key=repr)
    values = landing(spark, {"/w/30yr_00001.dat": [reading(h, 10 + h % 2) for h in range(30)]
                             + [reading(40, 500)]})
    odd = weather.temperature_anomalies(weather.timed_temperatures(values))
    assert rows(odd, "station", "temp") == [("00001", 500)]
    values.write.parquet(f"{workdir}/in")
    jobs.update_current_conditions(spark, f"{workdir}/in", f"{workdir}/state")
    assert rows(jobs.current_conditions_table(spark, f"{workdir}/state"), "station", "temp") == [("00001", 500)]


def test_the_weather_table_takes_the_line_that_landed_last(spark):
    first = landing(spark, {"/w/30yr_00001.dat": [reading(0, 10)]}, landed_at=dt.datetime(2026, 1, 1))
    later = landing(spark, {"/a/30yr_00001.dat": [reading(0, -9999)]}, landed_at=dt.datetime(2026, 1, 2))
    out = weather.hourly_weather(first.unionByName(later))
    assert rows(out, "station", "air_temp", "precip_6h", "path") == [("00001", None, 100, "/a/30yr_00001.dat")]


def test_citation_age_per_cohort(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 2), (3, 2), (1, 9), (8, 2)], "citing long, cited long")
    grants = spark.createDataFrame([(1, 2000), (1, 2005), (2, 1990), (3, 1980)], "patent long, year long")
    assert rows(citations.year_cohorts(pairs, grants)) == sorted([
        (1990, 10, 2, 1), (1990, -10, 1, 1), (1990, None, 1, 1), (None, None, 1, None)], key=repr)


def test_lines_that_differ_in_case_punctuation_or_spacing(spark):
    lines = landing(spark, {"/c/a.txt": ["Ab, c.", "ab C", "ab c", "ab c", "ab cé", "!?", "x", "x"]})
    out = corpus.near_duplicate_lines(lines)
    assert rows(out, "line", "first_offset", "group_lines", "group_texts") == sorted(
        [(x, 0, 4, 3) for x in ("Ab, c.", "ab C", "ab c", "ab c")], key=repr)


def test_the_feed_report_adds_up(spark):
    table = landing(spark, {"/c/a.txt": ["é", ""], "/c/b.txt": ["x"]}, repeat=3)
    assert rows(feeds.feed_report(table), "files", "lines", "copies", "bytes") == [(2, 3, 6, 6)]
