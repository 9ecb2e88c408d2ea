"""Find texts that differ by one character, without comparing all pairs.

Two texts are one step apart if one of them lacks a character of the other, or if both
are equal once the character at the same place is taken out. So every text is listed
under what is left when each of its characters is taken out, and meets its neighbours
there. A place where very many texts meet passes on only its most frequent one: the
rows are as many as the characters of the texts, however alike these are.

These rows are many times as large as the table that the planner estimates them from, so
both sides of every join are always shuffled and never sent whole to all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def more_frequent_neighbours(counts: DataFrame, text: str, count: str) -> DataFrame:
    """Texts with a more frequent neighbour: ``text, count, suggestion, suggestion_<count>``.

    ``counts`` has each text once. The suggestion is the neighbour with the greatest
    count, of equal ones the first in binary order. Characters are code points.
    """
    texts = counts.select(F.col(text).alias("text"), F.col(count).alias("n"))
    rank = F.struct((-F.col("n")).alias("n"), F.col("text"))  # the least is the best suggestion
    places = F.sequence(F.lit(1), F.char_length("text"))
    without = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(
        F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, F.char_length("text"))).alias("rest")))
    shorter = texts.where(F.char_length("text") > 0).select("text", "n", F.inline(without))

    replaced = shorter.groupBy("place", "rest").agg(F.min(rank).alias("best"))
    longer = shorter.groupBy("rest").agg(F.min(rank).alias("best"))
    whole = texts.select(F.col("text").alias("rest"), rank.alias("best"))
    found = shorter.join(replaced.hint("merge"), ["place", "rest"]).select("text", "n", "best").unionAll(
        texts.join(longer.hint("merge"), texts["text"] == longer["rest"]).select("text", "n", "best")).unionAll(
        shorter.join(whole.hint("merge"), "rest").select("text", "n", "best"))
    return found.where(-F.col("best.n") > F.col("n")).groupBy("text", "n").agg(F.min("best").alias("best")).select(
        F.col("text").alias(text), F.col("n").alias(count), F.col("best.text").alias("suggestion"),
        (-F.col("best.n")).alias(f"suggestion_{count}"))
