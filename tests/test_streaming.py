"""Incremental jobs on built landing files: restarts, re-deliveries and reruns."""

from __future__ import annotations

import datetime as dt
import os

from landing_rows import landing
from recordkit.plans import corpus
from recordkit.streaming import jobs

T1 = dt.datetime(2026, 1, 5, 10, 15)
T2 = dt.datetime(2026, 2, 7, 8, 0)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def folders(workdir):
    return os.path.join(workdir, "landing"), os.path.join(workdir, "state")


def test_word_totals_count_each_line_once_across_batches_and_reruns(spark, workdir):
    source, state = folders(workdir)
    first = landing(spark, {"/c/a.txt": ["a b", "b"]}, landed_at=T1, repeat=2)
    first.write.mode("append").parquet(source)
    jobs.update_word_totals(spark, source, state)
    # the second batch re-delivers the first file (same rows) and adds a new one
    second = first.unionByName(landing(spark, {"/c/b.txt": ["b c"]}, landed_at=T2))
    second.write.mode("append").parquet(source)
    jobs.update_word_totals(spark, source, state)
    jobs.update_word_totals(spark, source, state)
    out = rows(jobs.word_totals_table(spark, state), "word", "count", "last_landed_at")
    assert out == [("a", 1, T1), ("b", 3, T2), ("c", 1, T2)]


def test_provider_counts_survive_a_restart_with_nothing_new(spark, workdir):
    source, state = folders(workdir)
    landing(spark, {"/m/a.txt": ["a@qq.com", "a@qq.com", "x@host"]}, landed_at=T1
            ).write.mode("append").parquet(source)
    jobs.update_provider_counts(spark, source, state)
    before = rows(jobs.provider_counts_table(spark, state), "provider", "address", "count")
    jobs.update_provider_counts(spark, source, state)
    landing(spark, {"/m/b.txt": ["a@qq.com"]}, landed_at=None).write.mode("append").parquet(source)
    jobs.update_provider_counts(spark, source, state)
    after = rows(jobs.provider_counts_table(spark, state), "provider", "address", "count")
    assert before == [("qq", "a@qq.com", 2)] and after == [("qq", "a@qq.com", 3)]


def test_directory_upsert_keeps_the_latest_line_and_ignores_a_rerun(spark, workdir):
    source, state = folders(workdir)
    batch = landing(spark, {"/ref/Station.txt": ["12345 OLD N", "12345 NEW S", "bad row",
                                                 "1234x BAD E"]}, landed_at=T1)
    batch.write.mode("append").parquet(source)
    jobs.upsert_directory(spark, source, state)
    batch.write.mode("append").parquet(source)
    jobs.upsert_directory(spark, source, state)
    out = rows(jobs.directory_table(spark, state), "station_id", "name", "region")
    assert out == [("12345", "NEW", "S")]
    later = landing(spark, {"/ref/Station2.txt": ["12345 LATER W"]}, landed_at=T2)
    later.write.mode("append").parquet(source)
    jobs.upsert_directory(spark, source, state)
    assert rows(jobs.directory_table(spark, state), "station_id", "name") == [("12345", "LATER")]
    quarantined = spark.read.parquet(os.path.join(state, "quarantine")).select("line").distinct()
    assert sorted(r.line for r in quarantined.collect()) == ["1234x BAD E", "bad row"]


def test_file_ingest_appends_each_file_once(spark, workdir):
    source, state = folders(workdir)
    a = landing(spark, {"/c/a.txt": ["one", "two"], "/c/skip.TXT": ["x"]}, landed_at=T1)
    a.write.mode("append").parquet(source)
    jobs.ingest_new_files(spark, source, state)
    a.unionByName(landing(spark, {"/c/b.txt": ["three"]}, landed_at=T2)).write.mode(
        "append").parquet(source)
    jobs.ingest_new_files(spark, source, state)
    jobs.ingest_new_files(spark, source, state)
    out = rows(jobs.ingested_files_table(spark, state), "path", "content", "line_count")
    assert out == [("/c/a.txt", "one\ntwo\n", 2), ("/c/b.txt", "three\n", 1)]
    expected = corpus.files_table(a.unionByName(landing(spark, {"/c/b.txt": ["three"]},
                                                        landed_at=T2)))
    assert out == rows(expected, "path", "content", "line_count")
