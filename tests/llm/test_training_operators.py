"""The training-data operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from recordkit.llm import (
    chat, common, exact, language, mixing, packing, passages, quality, repeats, simhash, suffixes, token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, n long, ranges string"


def documents(seed: int = 3) -> list[tuple]:
    """Texts with copies, shared passages, repeats within a text, and odd ones; extra columns clash."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 4))) for _ in range(90)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, texts = prose(130), []
    for k in range(24):
        texts.append(f"{prose(rng.randint(5, 90))} {passage if k % 3 == 0 else ''}\n{prose(rng.randint(1, 60))}")
    texts += [texts[1], texts[1].replace(" ", "  "), "der " * 300, "a" * 900, None, "", " \n", "x",
              prose(3000), texts[4] + " end"]
    return [(k, t, "en" if k % 2 else None, [None, "a", "b"][k % 3], 1, 2, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def covered(texts: dict, length: int, first_stays: bool) -> dict:
    at = defaultdict(list)
    for k in sorted(texts):
        for p in range(len(texts[k]) - length + 1):
            at[texts[k][p:p + length]].append((k, p))
    out = {k: np.zeros(len(t), bool) for k, t in texts.items()}
    for places in at.values():
        for k, p in places[1:] if first_stays else places if len(places) > 1 else ():
            out[k][p:p + length] = True
    return out


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_strings_and_passages(docs, rows, monkeypatch, crowd):
    found = repeats.repeated_spans
    for module in (suffixes, passages):
        monkeypatch.setattr(module, "repeated_spans", lambda *a: found(*a, crowd=crowd))
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    gone = covered(texts, suffixes.LENGTH, False)
    for r in suffixes.remove_repeated_strings(docs).collect():
        kept = bytes(np.frombuffer(texts[r.doc_id], np.uint8)[~gone[r.doc_id]])
        assert (bytes(r.kept), r.n_removed) == (kept, gone[r.doc_id].sum())
    words = {k: tuple(t.split()) for k, t in texts.items()}
    gone = covered(words, passages.WINDOW, True)
    for r in passages.remove_repeated_passages(docs).collect():
        kept = b" ".join(w for w, x in zip(words[r.doc_id], gone[r.doc_id]) if not x)
        assert (bytes(r.kept), r.n_removed) == (kept, gone[r.doc_id].sum())


def test_suffix_array_orders_all_or_the_wanted_suffixes():
    rng = random.Random(1)
    for _ in range(400):
        text = bytes(rng.choice(b"ab\0\xff"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 70)))
        wanted = np.array([rng.random() < 0.5 for _ in text])
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffixes.suffix_array(text, 100).tolist() == order
        assert suffixes.suffix_array(text, 100, wanted).tolist() == [i for i in order if wanted[i]]


def test_exact_groups_and_the_cuckoo_filter(docs, rows):
    form = {r[0]: "".join((r[1] or "").split()) for r in rows}
    groups = defaultdict(list)
    for r in rows:
        groups[form[r[0]]].append((-len(r[1] or ""), r[0]))
    for r in exact.duplicate_groups(docs).collect():
        own = groups[form[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(own)[1], len(own), min(own)[1] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(form[r.doc_id].encode()).hexdigest()
    assert exact.drop_duplicates(docs.limit(0)).count() == 0
    index = exact.DigestIndex(8)
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    assert all(index.insert(d, (1, 0, 0)) for d in digests) and not index.insert(digests[0], (2, 0, 0))
    assert not index.delete(digests[0]) and all(index.delete(d) for d in digests)
    assert not index.delete(digests[5]) and not any(index.filter.slots)


def test_repeated_rows_leave_one(spark):
    same = spark.createDataFrame([(1, "a b c")] * 3 + [(None, "z")], "doc_id long, text string")
    assert exact.drop_duplicates(same).count() == 2 and simhash.drop_near_duplicates(same).count() == 2


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicate_components(docs, rows, distance):
    prints = {r[0]: simhash.fingerprint((r[1] or "").encode()) for r in rows}
    name = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            name[a] = min(name[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance)
    out = simhash.near_duplicate_components(docs, max_distance=distance).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {
        k: (f"{prints[k]:016x}", name[k]) for k in prints}


def test_quality_statistics_and_verdicts(docs, rows):
    out = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times, repeated = Counter(windows), set()
        for k, w in enumerate(windows):
            if times[w] > 1:
                repeated |= set(range(k, k + 8))
        r = out[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert (r.n_symbols, r.n_dup_lines) == (
            sum(c in "#*$%&|<>" for w in words for c in w), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality.keep_good(docs).count() == sum(r.kept for r in out.values())
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_good_votes_outweigh_a_weak_bad_one(spark):
    # Votes made up for the test: "noisy" votes bad on every fifth text, whatever the others say.
    kinds = {"junk": ("a", "b", "c", "noisy"), "rare": ("d",)}
    votes = [(1, 1, 1, 1, 0, 700), (-1, -1, -1, 1, 0, 100), (1, 1, 1, -1, 0, 180), (-1, -1, -1, -1, 0, 25),
             (1, 1, 1, 1, -1, 3)]
    patterns = spark.createDataFrame(votes, "a int, b int, c int, noisy int, d int, n long")
    model = quality.fit_label_model(patterns, kinds)
    at = quality.places([patterns[x] for x in ("a", "b", "c", "noisy", "d")])
    good = quality.good_share(list(quality.odds_of_junk(model, at).values()))
    assert [r.good > 0.5 for r in patterns.select(good.alias("good")).collect()] == [True, False, True, False, False]


def test_each_kind_of_junk_goes_even_if_most_texts_are_junk(spark):
    # Made-up texts: plain ones, and ones with symbols, shouting or stammering.
    rng = random.Random(6)
    letters = "abcdefghijklmnop"
    prose = lambda: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(60)]
    spoilt = {"plain": lambda w: w, "symbols": lambda w: [x + "***" for x in w],
              "shouting": lambda w: [x.upper() + "!" for x in w],
              "stammer": lambda w: [x for x in w[:20] for _ in range(3)]}
    rows = [(kind, " ".join(change(prose()))) for kind, change in spoilt.items() for _ in range(40)]
    kept = quality.keep_good(spark.createDataFrame(rows, "kind string, text string").selectExpr(
        "monotonically_increasing_id() as doc_id", "*")).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in kept} == {"plain": 40}


def test_texts_without_blanks_between_words_are_kept(spark):
    # Made-up texts: random runs of 15 to 30 letters in six scripts, and plain texts of short words.
    rng = random.Random(4)
    phrases = lambda letters, low, high, n: " ".join(
        "".join(rng.choices(letters, k=rng.randint(low, high))) for _ in range(n))
    letters = lambda first, last: [chr(k) for k in range(first, last + 1)]
    clean = {"thai": letters(0xE01, 0xE2E), "chinese": letters(0x4E00, 0x5E00), "japanese": letters(0x3041, 0x3096)}
    rows = [(x, phrases(own, 15, 30, 40)) for x, own in clean.items()]
    rows += [(x, phrases(own, 15, 30, 40)) for x, own in (
        ("latin", letters(97, 122)), ("cyrillic", letters(0x430, 0x44F)), ("hindi", letters(0x905, 0x939)))]
    rows += [(f"plain {k}", phrases("abcdefghij", 2, 9, 60)) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    gone = {x for x, _ in rows} - {r.doc_id for r in quality.keep_good(docs).collect()}
    assert gone == {"latin", "cyrillic", "hindi"}


def test_mixing_reaches_the_targets(spark):
    rows = [(k, "w " * (k % 7 + 1), ["a", "b", "c", None][k % 4]) for k in range(8000)]
    out = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    by_source = {r[0]: r[2] for r in rows}
    taken, target = Counter(), {}
    for r in out:
        taken[by_source[r.doc_id]] += r.taken
        target[by_source[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    total = sum(r.size for r in out)
    assert math.isclose(sum(target.values()), 1.5 * total)
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in target)


def test_mixing_reaches_the_targets_without_ids(spark):
    rows = [(None, f"w {k}", "ab"[k % 2]) for k in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).groupBy("target").agg({"taken": "sum"}).collect()
    assert len(plan) == 2 and all(abs(taken - target) < 0.05 * target for target, taken in plan)
    mixed = Counter(r.source for r in mixing.mix(docs).collect())
    assert sorted(2 * n for n in mixed.values()) == sorted(taken for _, taken in plan)


def test_token_files_and_packing_round_trip(spark, docs, rows, workdir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    token_files.write_token_files(docs, f"{workdir}/files")
    start = 0
    for r in token_files.read_token_files(spark, f"{workdir}/files").orderBy("doc_id").collect():
        own = np.array(ids[r.doc_id] + [1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    pieces = defaultdict(dict)
    for r in packing.pack(docs, longest=64).collect():
        assert r.length == 4 * len(r.tokens) // 16 and r.length.bit_count() == 1
        pieces[r.doc_id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
    for k, own in pieces.items():
        assert [i for at in sorted(own) for i in own[at]] == ids[k] + [2]


def test_packed_sequences_lie_in_a_folder_per_length(spark, docs, workdir):
    packed = packing.pack(docs, longest=64)
    packing.write_buckets(packed, f"{workdir}/buckets")
    content = lambda rows: sorted((r.length, r.doc_id, r.start, bytes(r.tokens)) for r in rows)
    rows = packed.collect()
    assert content(spark.read.parquet(f"{workdir}/buckets").collect()) == content(rows)
    assert {x for x in os.listdir(f"{workdir}/buckets") if x.startswith("length=")} == {
        f"length={r.length}" for r in rows}
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    parts = {"xx": ["tha", "ing", "er"], "yy": ["éau", "que", "oi"], "zz": ["sch", "ung", "ü"]}
    rows = [(k, " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(30)), x)
            for k, x in enumerate(rng.choices(list(parts), k=300))] + [(900, None, "xx"), (901, "12 !", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r.doc_id: r for r in language.predict(docs, language.train(docs)).collect()}
    assert all(out[k].lang_pred == x for k, _, x in rows[:300] if out[k].held_out)
    assert out[900].lang_pred == out[901].lang_pred == "und"


def test_every_language_is_learned_from_as_many_texts(spark):
    # Made-up labels and texts; the last language has long texts only.
    usable = [k for k in range(1100) if zlib.crc32(str(k).encode()) % 5]
    rows = [(k, f"text {k}", f"l{n % 130}") for n, k in enumerate(usable[:520])]
    rows += [(usable[0], f"again {k}", "l0") for k in range(5)] + [rows[1]] * 5
    rows += [(k, f"START {k} " + "long " * 9000 + "END", "long") for k in usable[520:524]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    found = language.training_texts(docs, per_language=3).collect()
    assert Counter(r.lang for r in found) == {x: 3 for x in {r[2] for r in rows}}
    assert len(set(found)) == len(found)
    long = [r.text for r in found if r.lang == "long"]
    assert all(t.startswith("start") and t.endswith("end") and len(t) < 20_010 for t in long)
    assert language.train(docs, per_language=3).languages == sorted({r[2] for r in rows})


@pytest.mark.parametrize("segment", [10_000, 450])
def test_chat_windows_hold_every_turn_once(spark, segment):
    # Made-up turns, some with the template's own marks and backslashes.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "plain words " * 30, "", None, "<<s>s>"]
    turns = [(c, t, ["system", "user", "assistant"][min(t, 1 + t % 2)], texts[(c + t) % 6])
             for c in range(5) for t in range(40)]
    turns += [(9, t, "user" if t else "system", "same") for t in range(300)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(table, budget=200, history=60, segment=segment)
    assert out.groupBy("conv_id").count().where("count < 3").count() == 0
    for r in out.collect():
        inside = chat.read_turns(r.text)
        assert inside[0][0] == "system" and [x[0] for x in inside].count("system") == 1
        assert r.n_tokens <= 200
        assert r.n_repeated > 1 or r.conv_id < 9 or r.segment == r.window == 0
    for r in chat.conversation_digests(out).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        said = "".join(f"{t[2]}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_long_texts_score_alike_in_any_number_of_steps(monkeypatch):
    texts = [b"tha ing er " * 3000, b"que oi " * 900, b"x"]
    model = language.fit(texts[:2], ["xx", "yy"])
    whole = model.scores(texts, model.lookup())
    monkeypatch.setattr(language, "BLOCKS_AT_ONCE", 2)
    assert np.allclose(model.scores(texts, model.lookup()), whole)


def test_all_byte_sequences_of_many_scripts_are_known():
    # Made-up texts of random letters from scripts with many of them.
    rng = random.Random(2)
    scripts = {"han": (0x4E00, 0x9FFF), "hangul": (0xAC00, 0xD7A3), "greek to thaana": (0x370, 0x7B1)}
    texts = {x: "".join(chr(rng.randint(*ends)) for _ in range(80_000)).encode() for x, ends in scripts.items()}
    model = language.fit(list(texts.values()), list(texts))
    table = model.lookup()
    assert len(model.grams) > 1 << 16
    assert (table[model.grams] == np.arange(len(model.grams))).all()
    assert {int(k) >> 16 for k in model.grams} >= set(b"".join(texts.values()))
    scores = model.scores([t[30_000:60_000] for t in texts.values()], table)
    assert [model.languages[k] for k in scores.argmax(1)] == list(texts)


def test_map_of_repeated_keys_tells_smallest_hashes_apart(spark):
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 50, 4000))  # smallest hashes have few leading bits
    known = rng.random(len(keys)) < 0.5
    bits = repeats._bit_map(spark.createDataFrame([(int(k),) for k in keys[known]], "key long"))
    found = repeats._has(bits, keys.astype(np.uint64))
    assert found[known].all() and found[~known].mean() < 0.01


def test_long_runs_of_one_letter_with_a_crowded_key(spark, monkeypatch):
    found = repeats.repeated_spans
    monkeypatch.setattr(suffixes, "repeated_spans", lambda *a: found(*a, crowd=2))
    texts = {0: b"a" * 900, 1: b"a" * 700, 2: b"b" + b"a" * 500, 3: b"a" * 450 + b"c", 4: b"d" * 400}
    docs = spark.createDataFrame([(k, t.decode()) for k, t in texts.items()], "doc_id long, text string")
    gone = covered(texts, suffixes.LENGTH, first_stays=False)
    rows = suffixes.remove_repeated_strings(docs).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {k: int(g.sum()) for k, g in gone.items()}


def test_near_copies_of_a_text_are_compared_in_turn(monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.integers(97, 123, 3000).astype(np.uint8)
    texts = []
    for k in range(60):  # made-up copies of one text, each with a letter of its own changed
        own = base.copy()
        own[k * 50] = 65 + k % 26
        texts.append(own.tobytes())
    texts += [rng.integers(97, 123, 700).astype(np.uint8).tobytes(), b"z" * 900]
    group = [{"content": t, "windows": len(t) - 399, "n": 1} for t in texts]
    places = Counter(t[a:a + 400] for t in texts for a in range(len(t) - 399))
    want = [[places[t[a:a + 400]] > 1 for a in range(len(t) - 399)] for t in texts]
    sizes, found = [], suffixes.suffix_array
    monkeypatch.setattr(suffixes, "LARGE", 20_000)
    monkeypatch.setattr(suffixes, "suffix_array", lambda text, *a: (sizes.append(len(text)), found(text, *a))[1])
    for own, ranges in zip(want, suffixes.repeated_windows(group), strict=True):
        flags = np.zeros(len(own), bool)
        for a, b in ranges:
            flags[a:b] = True
        assert flags.tolist() == own
    assert max(sizes) < 60_000 < sum(map(len, texts))


def test_a_common_phrase_moves_few_spans(spark):
    rng = random.Random(9)
    other = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    phrase = other(200)
    texts = [other(500) + phrase + other(500) for _ in range(12)]
    texts += [texts[0], texts[1][:900]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = repeats.repeated_spans(docs, suffixes.byte_units, suffixes.LENGTH, suffixes.GRAM, crowd=2).collect()
    assert {0, 1, 12, 13} <= {r.doc_id for r in spans} and len(spans) < 100


def test_row_numbers_keep_the_number_of_splits(spark):
    common.numbered(spark.range(10)).count()
    assert int(spark.conf.get(common.PARALLELISM)) >= 1
