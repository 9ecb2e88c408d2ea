"""Language-model scores: plain word counts, gradients, and held-out texts made up of few words."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from recordkit.llm import attention, scoring


def texts(n: int) -> list[str | None]:
    """Texts in two made-up languages, whose words never mix."""
    rng = random.Random(5)
    kinds = [["ka", "Lô", "mirá", "tesü", "kalo"], ["the", "cat", "sat", "mat", "on"]]
    out = [" ".join(rng.choice(kinds[k % 2]) for _ in range(rng.randint(1, 60))) for k in range(n)]
    return [*out, None, "", " \n\x0b", "KA Ka\tka ", "É é unheard", "x" * 3000, out[0], out[0]]


@pytest.mark.parametrize("chunk, part", [(16 << 20, 300), (2000, 1 << 20)])
def test_scores_of_all_texts(spark, monkeypatch, chunk, part):
    monkeypatch.setattr(scoring, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(scoring, "SLICE_BYTES", part)
    monkeypatch.setattr(scoring, "CHUNKS_PER_COPY", 2)
    rows = [(k, t, k % 4 == 1, 7, "x") for k, t in enumerate(texts(200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, n long, words string")
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", "".join(
        c.lower() if c.isascii() else c for c in t or "")) + [None] for k, t, *_ in rows}
    counts = Counter(w for k, _, held, *_ in rows if not held for w in words[k])
    total = sum(counts.values())
    found = {r.doc_id: r for r in scoring.score_texts(docs.repartition(2)).collect()}
    assert len(found) == len(rows)
    for k, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        r = found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in found.values() if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert found[0].score == pytest.approx(found[206].score, rel=1e-4) == found[207].score


def test_scores_without_rows_or_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "doc_id long, text string, held_out boolean")
    one, two = sorted(scoring.score_texts(docs).collect())
    assert (one.n_tokens, one.n_known, one.train_tokens, one.base_score) == (3, 0, 0, 0)
    assert two.score == pytest.approx(-math.log10(50257), rel=1e-3)
    assert scoring.score_texts(docs.where("false")).count() == 0


def test_a_worker_keeps_no_more_words_than_allowed(monkeypatch):
    monkeypatch.setattr(scoring, "CACHED_WORDS", 100)
    known = scoring.KnownWords(os.path.join(os.environ["TOKENIZER_DIR"], scoring.BYTE_VOCABULARY))
    first = [f"one{k}" for k in range(80)]
    ids = known.subwords(first).ids.tolist()
    known.subwords([f"two{k}" for k in range(80)])
    assert len(known.codes) == 80
    assert known.subwords(first).ids.tolist() == ids


def test_every_training_text_is_learned_from():
    parts = scoring.Subwords(np.arange(3000, dtype=np.int32), np.ones(3000, np.int64), 3000)
    bounds = np.array([0, 1, 1, 600_000, 601_000])
    codes = np.arange(bounds[-1]) % 3000
    pieces = scoring._pieces(parts, codes, bounds, np.array([0, 1, 2]), 1)
    tokens = np.concatenate([np.frombuffer(x, np.int32) for x in pieces])
    assert len(tokens) == 600_000 + 3 and (tokens == 3000).sum() == 3


def test_what_is_kept_of_texts_is_smaller_than_they_are(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    rows = [(k, " ".join(rng.choices(words, k=1000)), False) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], scoring.BYTE_VOCABULARY)
    files = [x.removeprefix("file:") for x in scoring.text_chunks(docs, path).inputFiles()]
    assert sum(map(os.path.getsize, files)) < sum(len(t) for _, t, _ in rows) / 2


def test_a_round_of_training_takes_every_block(monkeypatch):
    vocabulary = attention.Vocabulary(np.array([5, 3, 2]))
    stream = attention.Stream(np.zeros(5000, np.int32), np.array([5000]), 2, vocabulary.known)
    seen = []
    monkeypatch.setattr(attention, "STEPS", 3)
    monkeypatch.setattr(attention, "LEAST", 2)
    monkeypatch.setattr(attention, "MOST", 50)
    monkeypatch.setattr(attention, "gradient", lambda v, w, s, at: (seen.extend(at), np.zeros_like(w)))
    attention.trained(vocabulary, vocabulary.initial(), stream, 0, 4, 1)
    assert set(seen) == set(range(stream.blocks))


def test_attention_gradient_and_separate_texts():
    rng = np.random.default_rng(0)
    vocabulary = attention.Vocabulary(np.array([5, 0, 9, 3, 0, 1, 7, 2]))
    vector = vocabulary.initial()
    vector += rng.standard_normal(len(vector)).astype(np.float32) * np.float32(0.2)
    own = [rng.integers(0, 8, n) for n in (1, 40, 3, 2, 25)]
    stream = lambda x: attention.Stream(vocabulary.rank[np.concatenate(x)], np.array([len(t) for t in x]),
                                        int(vocabulary.rank[0]), vocabulary.known)
    every = stream(own)
    logs = attention.log_probabilities(vocabulary, vector, every)
    alone = np.concatenate([attention.log_probabilities(vocabulary, vector, stream([t])) for t in own])
    assert np.allclose(logs, alone, atol=1e-4)
    blocks = np.arange(every.blocks)
    loss, slope = attention.gradient(vocabulary, vector, every, blocks)
    unseen = np.isin(np.concatenate(own), [1, 4]) * np.log(2)
    assert loss == pytest.approx(-(logs + unseen).mean(), abs=0.01)
    for k in rng.integers(0, len(vector), 60):
        step = np.zeros_like(vector)
        step[k] = 0.01
        rise = (attention.gradient(vocabulary, vector + step, every, blocks)[0]
                - attention.gradient(vocabulary, vector - step, every, blocks)[0]) / 0.02
        assert slope[k] == pytest.approx(rise, abs=2e-3)


def test_probabilities_sum_to_one():
    vocabulary = attention.Vocabulary(np.array([5, 0, 9, 3, 0, 1, 7, 2]))
    ends = [attention.log_probabilities(vocabulary, vocabulary.initial(), attention.Stream(
        vocabulary.rank[np.array([2, 3, k])], np.array([3]), int(vocabulary.rank[0]), vocabulary.known))[-1]
        for k in range(8)]
    assert np.exp(ends).sum() == pytest.approx(1, abs=1e-3)


def test_subwords_of_many_words_equal_those_of_each(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], scoring.BYTE_VOCABULARY)
    own = ["the", "don't", "x,y.", "\u00a0a\u00a0", "\u3000", "naïve", "12,5", "\u0120a", "日本", "'s", "<|endoftext|>"]
    for size in (3, 100):
        monkeypatch.setattr(scoring, "TOGETHER", size)
        known = scoring.KnownWords(path)
        for words in (own[:6], own[::-1]):
            found = known.subwords(words)
            for k, word in enumerate(words):
                ids = known.tokenizer.encode(f" {word}", add_special_tokens=False).ids
                assert found.only(np.array([k])).ids.tolist() == ids
