"""Alignment of two tokenizers against a plain loop over the tokens of made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from recordkit.llm import alignment

TEXTS = ["The cat sat.", "the cat sat on the mat", "Zürich  größer\n\tnaïve", "日本語のテキスト 🙂🙂", None, "", " ", "\n",
         "<|endoftext|> </s> <s>x", "under▁score", "▁", "a\x00b\x07", "x" * 300, "cat cat  cat   cat ",
         "the cat sat on the mat", "it's 12,345.67 é ﻿   y", "<0x0A> Ġ"]
SCHEMA = "doc_id long, text string, chunk long, pairs string, links long"


def plain(texts: list, both: alignment.Aligner) -> list[dict]:
    letters, found = alignment.byte_letters(), []
    for text in texts:
        want = f" {text}".encode() if text else b""
        first = both.first.encode(f" {text}", add_special_tokens=False).ids if text else []
        second = both.second.encode(text) if text else []
        a = [bytes(letters[c] for c in both.first.id_to_token(i)) for i in first]
        pieces = [both.second.id_to_piece(i) for i in second]
        b = [bytes([int(p[3:5], 16)]) if both.second.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in zip(second, pieces)]
        if b"".join(a) != want or b"".join(b) != want:
            first, second, a, b = [], [], [], []
        ends = [[sum(map(len, x[:k + 1])) for k in range(len(x))] for x in (a, b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [[",".join(str(i) for i, e in zip(ids, end) if low < e <= high)
                   for ids, end in zip((first, second), ends)] for low, high in zip([0, *common], common)]
        links = [(first[ends[0].index(e)], second[ends[1].index(e)]) for e in common]
        found.append({"n": (len(first), len(second), len(common)), "links": links,
                      "groups": ";".join("|".join(g) for g in groups)})
    return found


@pytest.mark.parametrize("chunk", [8 << 20, 20])
def test_alignment_equals_a_plain_loop(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    folder = os.environ["TOKENIZER_DIR"]
    both = alignment.Aligner(os.path.join(folder, alignment.BYTE_VOCABULARY),
                             os.path.join(folder, alignment.PIECE_VOCABULARY))
    want = plain(TEXTS, both)
    counts = Counter(x for d in want for x in d["links"])
    top = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame([(k, t, 1, "x", 2) for k, t in enumerate(TEXTS)], SCHEMA).repartition(2)
    rows = {r.doc_id: r for r in alignment.align_documents(docs).collect()}
    assert len(rows) == len(TEXTS)
    for k, d in enumerate(want):
        r = rows[k]
        assert (r.n_a, r.n_b, r.n_groups) == d["n"] and r.n_links == len(d["links"]), TEXTS[k]
        assert bytes(r.groups).decode() == d["groups"]
        assert r.groups_sha256 == (hashlib.sha256(d["groups"].encode()).hexdigest() if d["links"] else "")
        assert r.count_sum == sum(counts[x] for x in d["links"])
        assert r.n_best == sum(counts[x] == top[x[1]] for x in d["links"])
    pairs = {(r.a, r.b): (r["count"], r.best) for r in alignment.token_pairs(docs).collect()}
    assert pairs == {x: (n, n == top[x[1]]) for x, n in counts.items()}
    assert alignment.align_documents(docs.where("false")).count() == 0


def test_words_and_parts_of_texts_have_the_ids_of_whole_texts(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    both = alignment.Aligner(os.path.join(folder, alignment.BYTE_VOCABULARY),
                             os.path.join(folder, alignment.PIECE_VOCABULARY))
    monkeypatch.setattr(alignment.cut_at_words, "__defaults__", (12,))
    odd = " ".join(x for x in TEXTS if x) * 3
    assert len(alignment.cut_at_words(odd)) > 10
    texts = [odd, *(x for x in TEXTS if x), "plain words only, twice: plain words"]
    for _ in range(2):
        first, second = (x.to_pylist() for x in both.encode(texts))
        assert first == [x.ids for x in both.first.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]
        assert second == both.second.encode(texts)
