"""Text operators: token streams, word counts, indexes and anagram groups.

All of them explode tokens with Spark's regex functions and aggregate with a
map-side partial aggregate, so a frequent word (or a file holding a tenth of
all lines) is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.functions import text as tx


def tokenize(lines: DataFrame, text_col: str = "line", *, lowercase: bool = False,
             keep: Sequence[str] = (), token_col: str = "word",
             position_col: str | None = None) -> DataFrame:
    """One row per token occurrence of ``text_col``.

    Tokens are maximal runs of characters other than space, tab, LF, CR and FF;
    punctuation stays attached and an empty token never occurs. With
    ``position_col`` the 1-based index of the token in its line is added.
    """
    # Lower-casing never creates or removes a separator, so the whole line is
    # lower-cased once instead of each token.
    source = tx.lower_code_points(text_col) if lowercase else F.col(text_col)
    toks = tx.tokens(source)
    if position_col:
        return (lines.select(*keep, F.posexplode(toks).alias("_pos", token_col))
                .withColumn(position_col, (F.col("_pos") + 1).cast("int"))
                .select(*keep, position_col, token_col))
    return lines.select(*keep, F.explode(toks).alias(token_col))


def word_count(lines: DataFrame, text_col: str = "line", *, lowercase: bool = False
               ) -> DataFrame:
    """``(word, count)`` over all token occurrences of ``text_col``."""
    return (tokenize(lines, text_col, lowercase=lowercase)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def bigram_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(first, second, count)`` over adjacent token pairs within each line."""
    toks = tx.tokens(text_col)
    pairs = F.arrays_zip(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                         F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))))
    return (lines.where(F.size(toks) > 1)
            .select(F.explode(pairs).alias("p"))
            .select(F.col("p.0").alias("first"), F.col("p.1").alias("second"))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")))


def repeat_sorted(pairs_col: str, value_field: str, count_field: str):
    """Expand a sorted array of (value, count) structs into a list with repeats."""
    return F.flatten(F.transform(
        F.array_sort(F.col(pairs_col)),
        lambda x: F.array_repeat(x[value_field], x[count_field].cast("int"))))


def grouped_list(df: DataFrame, key: str, value: str, list_col: str) -> DataFrame:
    """``(key, sorted list of value with duplicates kept)``.

    Values are first counted per ``(key, value)`` with a partial aggregate, so
    a key with millions of repeated values ships only its distinct values to
    the task that builds the list; the repeats are restored at the end.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return (counted.groupBy(key)
            .agg(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
                 .alias("_vs"))
            .select(key, repeat_sorted("_vs", "v", "n").alias(list_col)))


def invert_edges(df: DataFrame, src: str, dst: str, list_col: str = "sources") -> DataFrame:
    """``(dst, sorted list of src)``: an edge list inverted, repeats kept."""
    return grouped_list(df, dst, src, list_col)


def count_by_provider(df: DataFrame, address: str = "address", rule: str = "first_dot"
                      ) -> DataFrame:
    """``(provider, address, count)``: lines per address, tagged with its provider.

    ``first_dot``: the provider is the text between the first ``@`` and the
    first ``.`` of the whole address, and addresses whose first ``@`` is not
    before their first ``.`` are dropped. ``domain``: the address is trimmed
    and lower-cased, needs exactly one ``@`` with text on both sides, and the
    provider is the first label after it.
    """
    a = F.col(address)
    if rule == "first_dot":
        at, dot = F.instr(a, "@") - 1, F.instr(a, ".") - 1
        keyed = df.where(at < dot).select(F.substring(a, at + 2, dot - at - 1).alias("provider"),
                                          a.alias("address"))
    elif rule == "domain":
        norm = tx.lower_code_points(F.regexp_replace(a, r"^\s+|\s+$", ""))
        host = F.substring_index(norm, "@", -1)
        ok = ((F.size(F.split(norm, "@")) == 2) & (F.substring_index(norm, "@", 1) != "")
              & (host != "") & (F.substring_index(host, ".", 1) != ""))
        keyed = df.where(ok).select(F.substring_index(host, ".", 1).alias("provider"),
                                    norm.alias("address"))
    else:
        raise ValueError(f"unknown provider rule {rule!r}")
    return keyed.groupBy("provider", "address").agg(F.count(F.lit(1)).alias("count"))


def anagram_groups(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``(sorted_key, words)``: words grouped by their sorted code points.

    Case and duplicates are kept and groups of one are kept; each list is
    sorted in binary order.
    """
    keyed = words.select(F.col(word_col).alias("word"))
    counted = keyed.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    return (counted.withColumn("sorted_key", tx.sorted_code_points("word"))
            .groupBy("sorted_key")
            .agg(F.collect_list(F.struct(F.col("word").alias("v"), F.col("_n").alias("n")))
                 .alias("_vs"))
            .select("sorted_key", repeat_sorted("_vs", "v", "n").alias("words")))


def inverted_index(lines: DataFrame, text_col: str = "line", doc_col: str = "doc",
                   lowercase: bool = True) -> DataFrame:
    """``(word, postings)`` with one ``(doc, count)`` posting per document.

    Counts are formed per ``(word, doc)`` before the postings are collected,
    so a posting list has one entry per document, sorted by document name.
    """
    toks = tokenize(lines, text_col, lowercase=lowercase, keep=[doc_col])
    per_doc = toks.groupBy("word", doc_col).agg(F.count(F.lit(1)).alias("count"))
    return (per_doc.groupBy("word")
            .agg(F.array_sort(F.collect_list(
                F.struct(F.col(doc_col).alias("doc"), F.col("count")))).alias("postings")))
