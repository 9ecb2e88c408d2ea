"""Operators in a row, on rows that Spark deals out anew each time, and large groups of repeated strings."""

from __future__ import annotations

import random

import pytest

from recordkit.llm import exact, quality, simhash, suffixes
from recordkit.llm.common import settled, stored


@pytest.fixture()
def restless(spark):
    """Settings under which small tables are shuffled and merged as large ones are."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.files.maxPartitionBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_operators_in_a_row_equal_stored_steps(spark, restless):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(15, 120))) for _ in range(300)]
    texts += [t.replace(" ", "  ") for t in texts[:90]] + [f"{t} end" for t in texts[100:180]] + ["short"] * 30
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test-documents")
    steps = [quality.keep_good, exact.drop_duplicates, simhash.drop_near_duplicates]
    chained, apart = docs, docs
    for step in steps:
        chained, apart = step(chained), stored(step(apart), "test-step")
    assert sorted(r.doc_id for r in chained.collect()) == sorted(r.doc_id for r in apart.collect())
    assert settled(docs) is docs and settled(chained) is not chained


@pytest.mark.parametrize("seed", range(20))
def test_large_groups_are_cut_before_they_are_compared(monkeypatch, seed):
    rng = random.Random(seed)
    common = bytes(rng.choice(b"abc") for _ in range(30))
    noise = lambda: bytes(rng.choice(b"abcdefgh") for _ in range(rng.randint(0, 12)))
    contents = {noise() + (common if rng.random() < 0.7 else noise()) + noise() + b"12345678" for _ in range(40)}
    group = [{"content": c, "windows": len(c) - 7, "n": rng.choice([1, 1, 1, 3])} for c in sorted(contents)]
    whole = list(suffixes.repeated_windows(group, 8))
    monkeypatch.setattr(suffixes, "LARGE", 10)
    assert list(suffixes.repeated_windows(group, 8)) == whole
