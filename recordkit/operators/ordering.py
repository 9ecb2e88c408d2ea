"""Sorting, ranking and top-N operators.

A global order is built with range partitioning (sampled boundaries, one sort
per partition), never by funnelling rows through one task. Per-group top-N
uses a ranking window followed by a rank filter, which Spark turns into a
partial group limit applied before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordkit.session import shared_dir


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_sort(df: DataFrame, order: Sequence[str | Column],
               partitions: int | None = None) -> DataFrame:
    """Rows in one global order: range-partitioned, each partition sorted.

    Written out, the part files in name order hold the rows in total order.
    """
    cols = [_c(c) for c in order]
    if partitions:
        return df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols)
    return df.orderBy(*cols)


def ranked_sort(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in the global order.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so that partition contents are fixed. A small table with
    one row per partition gives each partition's starting rank; it has as many
    rows as there are partitions, so broadcasting it is always cheap. A row's
    rank is its partition's start plus its index inside the partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [_c(c) for c in order]
    placed = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                       F.min("_rid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_pid", "_first",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = placed.join(F.broadcast(starts), "_pid")
    return ranked.withColumn(
        rank_col, F.col("_start") + (F.col("_rid") - F.col("_first")) + 1
    ).drop("_pid", "_rid", "_first", "_start")


def secondary_sort(df: DataFrame, key: str, order: Sequence[str | Column],
                   position_col: str | None = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Gather all rows of a key into one partition, sorted by key then ``order``.

    With ``position_col`` the 1-based position of each row inside its key
    group is added; the window reuses the hash partitioning on ``key`` so
    there is a single shuffle.
    """
    cols = [_c(c) for c in order]
    placed = df.repartition(partitions, key) if partitions else df.repartition(key)
    if position_col:
        w = Window.partitionBy(key).orderBy(*cols)
        placed = placed.withColumn(position_col, F.row_number().over(w).cast("bigint"))
    return placed.sortWithinPartitions(F.col(key), *cols)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, with their rank.

    The ``row_number() <= n`` filter lets Spark cut every group to ``n`` rows
    inside each task before the shuffle, so a hot group costs ``n`` rows per
    task.
    """
    w = Window.partitionBy(*group).orderBy(*[_c(c) for c in order])
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[str | Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with rank 1 first.

    ``orderBy().limit()`` runs as a per-task top-``n`` and a merge of the
    partial results; the ranking window then sees only ``n`` rows.
    """
    cols = [_c(c) for c in order]
    top = df.orderBy(*cols).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_n_distinct(df: DataFrame, by: str, pick: str | Column, n: int = 3,
                   rank_col: str = "rank", payload: Sequence[str] = ()) -> DataFrame:
    """The rows holding the ``n`` largest distinct values of ``by``.

    Rows sharing a value collapse to the one with the greatest ``pick``. The
    result is ranked ascending: rank 1 is the smallest of the ``n`` values.
    """
    pick_col = _c(pick)
    cols = list(payload)
    best = F.max_by(F.struct(pick_col.alias("_pick"), *[F.col(c) for c in cols]),
                    pick_col).alias("_best")
    per_value = df.where(F.col(by).isNotNull()).groupBy(by).agg(best)
    top = per_value.orderBy(F.desc(by)).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(by)).cast("int").alias(rank_col), by,
        F.col("_best._pick").alias("_pick"), *[F.col(f"_best.{c}").alias(c) for c in cols])
