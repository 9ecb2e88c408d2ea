"""Approximate and learned results checked against exact answers or held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landing_rows import landing
from recordkit.plans import corpus, mail, weather
from reference import data_dir


def test_approx_distinct_words_within_two_percent(spark):
    tables = data_dir("sf0.1")
    est = corpus.approx_distinct_words(spark, tables).first()[0]
    exact = corpus.word_count_job(spark, tables).count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_addresses_within_five_percent(spark):
    tables = data_dir("sf0.1")
    est = {r.provider: r.est_addresses
           for r in mail.approx_distinct_addresses(spark, tables).collect()}
    exact = {r.provider: r.addresses
             for r in mail.provider_distinct_addresses(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[p] - exact[p]) <= max(1, 0.05 * exact[p]) for p in exact)


def test_sampled_counts_track_frequent_words(spark):
    tables = data_dir("sf0.1")
    exact = corpus.word_count_job(spark, tables).where("count >= 5000")
    est = corpus.sampled_word_count(spark, tables)
    joined = exact.join(est, "word", "left").collect()
    assert joined
    for r in joined:
        assert r.est_count is not None and abs(r.est_count - r["count"]) <= 0.2 * r["count"]


def test_sample_is_a_pure_function_of_line_position(spark):
    lines = landing(spark, {"/c/a.txt": [f"w{i}" for i in range(400)]}, repeat=2)
    a = corpus.sampled_lines(lines).select("offset").distinct().collect()
    b = corpus.sampled_lines(lines.repartition(7)).select("offset").distinct().collect()
    assert sorted(a) == sorted(b) and 10 < len(a) < 90


def test_quantiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    q = {r.station: r for r in weather.approx_temperature_quantiles(spark, tables).collect()}
    r = weather.parse_readings(corpus.read_lines(spark, tables, weather.TABLE)).where(
        weather.valid("temperature"))
    values = {}
    for row in r.select("station", "temperature").collect():
        values.setdefault(row.station, []).append(row.temperature)
    for station, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, got in ((0.5, q[station].p50), (0.9, q[station].p90)):
            lo = sum(1 for v in vs if v < got)
            hi = sum(1 for v in vs if v <= got)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_are_exact_over_threshold(spark):
    tables = data_dir("sf0.01")
    counts = corpus.word_count_job(spark, tables)
    total = counts.agg(F.sum("count")).first()[0]
    want = {r.word for r in counts.where(F.col("count") >= 0.001 * total).collect()}
    got = {r.word for r in corpus.approx_heavy_hitter_words(spark, tables).collect()}
    assert got == want
