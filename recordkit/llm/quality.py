"""Weakly supervised quality filter: rules vote, a label model weighs the votes.

Every rule looks at one statistic of a text and votes good (1), bad (-1) or
abstains (0). No rule decides alone. The label model knows good texts and several
kinds of junk (:data:`KINDS`), each of which some of the rules look for.
Expectation-maximisation estimates from the votes of all documents how often each
rule votes each way on texts of each class, starting from the shares of bad votes.
A document is kept when the posterior probability that it is good is at least one
half: bad votes that other rules bear out weigh much, those of a rule that often
stands alone weigh little, and good votes can outweigh them. Two base rules come
first: texts with fewer than 20 words, or with over 30 % of their words in repeated
passages, are rejected.

Everything runs as built-in column expressions and aggregates. The label model
is fitted on counts per vote pattern, of which there are at most three to the
power of the number of rules, however many documents there are.

A text with one kind of junk isn't outvoted by the rules for other kinds, as every
kind is a class of its own. Few documents can't overturn what the rules are believed
to do: each class starts with some imagined votes (a Dirichlet prior).

Defined cases: NULL and blank texts have no words and fail the base rules;
repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.common import (
    BLANKS, ROW, documents, let, numbered, settled, split_words, stored, without, without_rows,
)

SYMBOLS = "#*$%&|<>"
# Scripts that don't put blanks between words; all their characters take three bytes or more.
UNSPACED = "".join(rf"\p{{Is{x}}}" for x in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan", "Javanese",
    "Balinese", "Tai_Le", "New_Tai_Lue", "Tai_Tham", "Tai_Viet"))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
ROUNDS = 15
# Kinds of junk, and the rules that look for each.
KINDS = {
    "symbols": ("symbols", "plain_words"),
    "shouting": ("upper_case", "exclamations"),
    "repetition": ("repeats", "duplicate_lines", "variety"),
    "stammer": ("echoes",),
    "word_length": ("word_length",),
}
# How often a rule votes bad on the junk that it looks for, before any votes are
# counted, and how many imagined votes stand for that.
BELIEF = 0.95
IMAGINED = 2


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words covered by a window of ``width`` words that occurs twice or more.

    Windows are compared by a 64-bit hash. Texts without an equal pair, nearly
    all, stop after one pass through a hash set; in the others the windows are
    sorted, so the cost never grows with the square of the text's length.
    """
    def covered(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        twice = lambda s: F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1))
        starts = let(marked, lambda s: F.array_sort(F.transform(twice(s), lambda x: x["i"])))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - i,
                                                                         F.lit(width)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n))

    def count(w: Column) -> Column:
        return F.when(F.size(w) <= width, F.lit(0).cast("bigint")).otherwise(
            let(_window_hashes(w, width), lambda h: F.when(
                F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint"))
                .otherwise(covered(h))))

    return let(words, count)


def _window_hashes(words: Column, width: int) -> Column:
    """A hash per window of ``width`` words: pairs are hashed, then pairs of pairs.

    Combining a hash with the one half a window further on takes few steps per
    word. ``width`` must be a power of two.
    """
    hashes, step = words, 1
    while step < width:
        hashes = let(hashes, lambda h, k=step: F.transform(
            F.slice(h, 1, F.size(h) - k), lambda x, i: F.xxhash64(x, F.get(h, i + k))))
        step *= 2
    return hashes


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def mostly_unspaced(text: Column, word_chars: Column) -> Column:
    """Whether over half of the ``word_chars`` characters are of scripts without blanks between words.

    Only texts with enough bytes beyond one a character for that are searched.
    """
    rest = F.length(F.regexp_replace(text, f"[{UNSPACED}]+", ""))
    return F.when(F.octet_length(text) - F.length(text) > word_chars,
                  2 * (F.length(text) - rest) > word_chars).otherwise(False)


def plain_words(words: Column) -> Column:
    """Words with a letter or digit and without symbols."""
    return F.size(F.filter(words, lambda x: x.rlike(r"[\p{L}\p{N}]") & ~x.rlike(f"[{SYMBOLS}]"))).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, row number and the statistics that the rules read, per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda chars: (F.length(text) - F.length(without(text, chars))).cast("bigint")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    stats = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
        plain_words(w).alias("n_plain_words"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("bigint").alias("n_echoes"),
        repeated_words(w).alias("n_repeat_words")))
    word_chars = F.length(without(text, BLANKS)).cast("bigint")
    return numbered(docs).select(
        "doc_id", ROW, stats.alias("s"), word_chars.alias("word_chars"),
        mostly_unspaced(text, word_chars).alias("unspaced"),
        count(SYMBOLS).alias("n_symbols"), count(upper).alias("n_upper"),
        count("!").alias("n_exclamations"), duplicate_lines(text).alias("n_dup_lines"),
        F.size(F.split(text, "\n")).cast("bigint").alias("n_lines"),
    ).select("doc_id", ROW, "s.*", "word_chars", "unspaced", "n_symbols", "n_upper", "n_exclamations",
             "n_dup_lines", "n_lines")


def vote(value: Column, bad_from: float, good_to: float | None = None) -> Column:
    """Bad (-1) from ``bad_from`` on, good (1) up to ``good_to`` if given, else abstain (0)."""
    bad = F.when(value >= bad_from, -1)
    return (bad if good_to is None else bad.when(value <= good_to, 1)).otherwise(0)


def votes() -> dict[str, Column]:
    """One vote per rule over the columns of :func:`text_statistics`."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    # Distinct words grow about as the square root of a text's length.
    variety = share("n_distinct_words", "n_words") * F.sqrt(F.greatest("n_words", F.lit(1)) / 100)
    return {
        "symbols": vote(share("n_symbols", "n_words"), 0.25),
        "upper_case": vote(share("n_upper", "word_chars"), 0.35),
        "exclamations": vote(share("n_exclamations", "n_words"), 0.4),
        "repeats": vote(share("n_repeat_words", "n_words"), 0.3),
        "duplicate_lines": vote(share("n_dup_lines", "n_lines"), 0.45),
        # Between blanks there are whole phrases in some scripts, whose length says nothing.
        "word_length": F.when(F.col("unspaced"), 0).otherwise(
            vote(F.abs(share("word_chars", "n_words") - 6.5), 8.0, 3.5)),
        "variety": vote(1 - variety, 0.92, 0.4),
        "plain_words": vote(1 - share("n_plain_words", "n_words"), 0.35, 0.1),
        "echoes": vote(share("n_echoes", "n_words"), 0.2),
    }


def places(votes_cast: list[Column]) -> Column:
    """Where the weights of a document's votes stand in the lists that :func:`fit_label_model` gives."""
    return F.array(F.lit(0), *[v + (3 * k + 2) for k, v in enumerate(votes_cast)])


def odds_of_junk(model: dict[str, list[float]], at: Column) -> dict[str, Column]:
    """How much likelier each kind of junk is than a good text, given the :func:`places` of its votes."""
    def odds(weights: list[float]) -> Column:
        values = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
        evidence = F.aggregate(at, F.lit(0.0), lambda total, k: total + F.get(values, k))
        return F.exp(F.least(evidence, F.lit(50.0)))

    return {kind: odds(weights) for kind, weights in model.items()}


def good_share(odds: list[Column]) -> Column:
    """Probability that a document is good, given the odds of all kinds of junk."""
    return F.lit(1.0) / sum(odds, F.lit(1.0))


def first_shares(kinds: dict[str, tuple[str, ...]]) -> dict[str, Column]:
    """The first guess: a document is of a kind by the share of bad votes among the rules for it."""
    count = lambda rules, test: sum((test(F.col(x)).cast("int") for x in rules), F.lit(0))
    bad = {k: (count(rules, lambda c: c == -1) + 0.05) / (count(rules, lambda c: c != 0) + 1)
           for k, rules in kinds.items()}
    whole = F.greatest(sum(bad.values(), F.lit(0.0)), F.lit(1.0))
    bad = {k: share / whole for k, share in bad.items()}
    return {"of_good": F.lit(1.0) - sum(bad.values(), F.lit(0.0))} | {f"of_{k}": c for k, c in bad.items()}


def fit_label_model(patterns: DataFrame, kinds: dict[str, tuple[str, ...]], rounds: int = ROUNDS
                    ) -> dict[str, list[float]]:
    """Log-odds of each kind of junk against good: before any vote, then what every vote adds.

    Each rule, in the order of ``kinds``, has three: for bad, abstaining and good.
    ``patterns`` has a column per rule and ``n``, the documents that voted so. Each
    round is one aggregate over the patterns: it counts the votes in every class, as
    far as documents belong to it, and weighs the votes by that.
    """
    rules = [x for own in kinds.values() for x in own]
    each = F.inline(F.array(*[F.struct(F.lit(x).alias("rule"), F.col(x).alias("vote")) for x in rules]))
    model = {kind: [0.0] * (3 * len(rules) + 1) for kind in kinds}
    patterns = patterns.withColumn("at", places([F.col(x) for x in rules]))
    shared = patterns.withColumns(first_shares(kinds))
    for _ in range(rounds):
        rows = shared.select("n", *[(F.col("n") * F.col(f"of_{k}")).alias(f"of_{k}") for k in ("good", *kinds)],
                             each).groupBy("rule", "vote").agg(
            F.sum("n").alias("n"), *[F.sum(f"of_{k}").alias(f"of_{k}") for k in ("good", *kinds)]).collect()
        if not rows:
            break
        whole = lambda column: sum(r[column] for r in rows if r["rule"] == rules[0])
        total, good = whole("n"), whole("of_good")
        for kind, own in kinds.items():
            size = whole(f"of_{kind}")
            weights = [math.log((size + IMAGINED) / (good + IMAGINED))] + [0.0] * (3 * len(rules))
            for r in rows:
                # Rules are taken to vote as they do overall, save on the junk that they look for.
                usual = r["n"] / total
                sought = BELIEF if r["vote"] == -1 else (1 - BELIEF) / 2
                in_good = (r["of_good"] + IMAGINED * usual) / (good + IMAGINED)
                in_kind = (r[f"of_{kind}"] + IMAGINED * (sought if r["rule"] in own else usual)) / (size + IMAGINED)
                # Only bad votes count against a text.
                weight = math.log(in_kind / in_good)
                weights[3 * rules.index(r["rule"]) + r["vote"] + 2] = (
                    max(weight, 0.0) if r["vote"] == -1 else min(weight, 0.0))
            model[kind] = weights
        shared = patterns.withColumns({f"of_{k}": c for k, c in odds_of_junk(model, F.col("at")).items()})
        shared = shared.withColumn("of_good", good_share([F.col(f"of_{k}") for k in kinds])).withColumns(
            {f"of_{k}": F.col(f"of_{k}") * F.col("of_good") for k in kinds})
    return model


def judged(statistics: DataFrame, model: dict) -> DataFrame:
    """``statistics`` with ``base_failed``, ``quality`` (the posterior) and ``kept``."""
    cast = votes()
    odds = odds_of_junk(model, places([cast[x] for own in KINDS.values() for x in own]))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (statistics.withColumn("base_failed", failed)
            .withColumn("quality", good_share(list(odds.values())))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def label_model(statistics: DataFrame) -> dict:
    """The label model of all rows of ``statistics``."""
    rules = votes()
    patterns = statistics.select(*[c.alias(n) for n, c in rules.items()]).groupBy(*rules).agg(
        F.count(F.lit(1)).alias("n"))
    return fit_label_model(stored(patterns.coalesce(1), "vote-patterns"), KINDS)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``quality`` and ``kept``."""
    statistics = stored(text_statistics(docs), "quality-statistics")
    return judged(statistics, label_model(statistics)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the label model rejects, same columns."""
    docs = settled(docs)
    statistics = stored(text_statistics(docs), "quality-statistics")
    rejected = judged(statistics, label_model(statistics)).where(~F.col("kept"))
    return without_rows(docs, rejected.select(ROW))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts of the whole ``documents`` table."""
    return quality_verdicts(documents(spark, tables_dir))
