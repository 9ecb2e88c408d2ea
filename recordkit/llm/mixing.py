"""Mix the documents of several sources to target weights.

The words of every source are added up, a target is set for each source, and
each document is taken ``floor(rate)`` times plus one more time with a
probability equal to the fraction, where ``rate = target / source size``. The
draw is a hash of the document id, or of the text where there is no id, so reruns
and recomputed tasks agree.

Defined cases: a NULL text has no words; NULL is a source of its own, sorted
last; a source without words has target 0 and its documents are not taken;
repeated rows with one ``doc_id`` share one draw, as do equal texts without one. Columns other than the three
named ones are carried along by :func:`mix` and ignored by :func:`mixing_plan`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.llm.common import documents, split_words, stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2.0
SEED = 11


def n_words(text: Column) -> Column:
    """Number of words between runs of ASCII white space, 0 for NULL."""
    return F.size(split_words(text)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """``(source, source_size, target)`` from one row per source.

    Sources in code-point order get the weights in turn and share
    ``total_share`` of all words. No target exceeds ``max_repeat`` times its
    source; what is cut off goes to the others by weight. That is the level
    ``L`` at which the targets ``min(max_repeat * size, L * weight)`` add up:
    sources sorted by the level at which they are full are full exactly when
    the sum at that level is within the total. The windows run over one row
    per source, after all documents have been aggregated.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     (turn % len(weights) + 1).cast("int")).alias("w"),
        (F.col("source_size") * max_repeat).alias("cap"))
    everything = Window.partitionBy()
    upto = Window.orderBy((F.col("cap") / F.col("w")), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    level = ranked.select(
        "*", (F.sum("source_size").over(everything) * total_share).alias("total"),
        F.sum("cap").over(upto).alias("full_caps"),
        (F.sum("w").over(everything) - F.sum("w").over(upto)).alias("open_w"))
    full = level.withColumn(
        "full", F.col("full_caps") + F.col("cap") / F.col("w") * F.col("open_w") <= F.col("total"))
    rest = F.col("total") - F.coalesce(
        F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(everything)
    return full.select("source", "source_size",
                       F.when(F.col("full"), F.col("cap"))
                       .otherwise(F.least("cap", rest * F.col("w") / open_weight)).alias("target"))


def text_key() -> Column:
    """A hash of the text of documents without an id, NULL for the others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text"))


def copies(doc_id: Column, key: Column, rate: Column, seed: int = SEED) -> Column:
    """How often a document is taken at ``rate``: its floor plus a draw seeded by its id and ``key``.

    A NULL leaves the hash as it is.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, key), 11) / F.lit(float(2 ** 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")).cast("bigint")


def _targets_of(docs: DataFrame, **options) -> DataFrame:
    sizes = docs.groupBy("source").agg(F.sum(n_words(F.col("text"))).alias("source_size"))
    return stored(source_targets(sizes, **options), "mixing-targets")


def _joined(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Every document with ``__size`` (its source's words), ``__target`` and ``__copies``.

    ``docs`` has the :func:`text_key` as ``__key``.
    """
    t = targets.select(F.col("source").alias("__source"), F.col("source_size").alias("__size"),
                       F.col("target").alias("__target"))
    rate = F.when(F.col("__size") > 0, F.col("__target") / F.col("__size")).otherwise(0.0)
    return (docs.join(t, F.col("source").eqNullSafe(F.col("__source")), "left")
            .withColumn("__copies", copies(F.col("doc_id"), F.col("__key"), rate)))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixture: the rows of ``docs``, each as often as it is taken, same columns."""
    taken = _joined(docs.withColumn("__key", text_key()), _targets_of(docs, **options)).where("__copies > 0")
    return (taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken`` (words taken in all)."""
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"),
                        text_key().alias("__key"))
    return _joined(sized, _targets_of(docs, **options)).select(
        "doc_id", "size", F.col("__size").alias("source_size"), F.col("__target").alias("target"),
        (F.col("size") * F.col("__copies")).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing plan of the whole ``documents`` table."""
    return mixing_plan(documents(spark, tables_dir))
