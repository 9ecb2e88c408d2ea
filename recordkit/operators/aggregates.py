"""Grouped statistics over typed records.

Every operator is a single ``groupBy().agg()`` of built-in aggregates, which
Spark runs as a partial aggregate in each task, one hash exchange on the
grouping keys and a final merge. A key holding a third of all rows therefore
costs one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions import numbers


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def group_mean(df: DataFrame, keys: Sequence[str] | str, value: str,
               mean_col: str = "mean", count_col: str | None = "n") -> DataFrame:
    """True mean of ``value`` per key (any sign), with the value count."""
    aggs = [F.avg(value).alias(mean_col)]
    if count_col:
        aggs.append(F.count(value).alias(count_col))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def truncated_mean(df: DataFrame, keys: Sequence[str] | str, value: str,
                   sentinel: int | None = -9999, mean_col: str = "mean",
                   count_col: str = "n") -> DataFrame:
    """Integer mean truncated toward zero, skipping the missing-value marker.

    A group whose values are all missing has no row.
    """
    rows = df.where(F.col(value).isNotNull())
    if sentinel is not None:
        rows = rows.where(F.col(value) != sentinel)
    agg = rows.groupBy(*_cols(keys)).agg(F.sum(F.col(value).cast("bigint")).alias("_sum"),
                                          F.count(value).alias(count_col))
    return agg.select(*_cols(keys),
                      numbers.truncating_div(F.col("_sum"), F.col(count_col))
                      .cast("int").alias(mean_col),
                      count_col)


def group_max(df: DataFrame, keys: Sequence[str] | str, value: str,
              floor: int | None = 0, max_col: str = "max_value") -> DataFrame:
    """Largest value per key; with ``floor`` the result is never below it."""
    m = F.max(value)
    if floor is not None:
        m = F.greatest(m, F.lit(floor).cast("bigint"))
    return df.groupBy(*_cols(keys)).agg(m.alias(max_col))


def range_envelope(df: DataFrame, keys: Sequence[str] | str, low: str, high: str,
                   unit: str = "k", count_col: str | None = None) -> DataFrame:
    """Least low and greatest high per key, plus ``low-high<unit>`` text."""
    aggs = [F.min(low).alias("low"), F.max(high).alias("high")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*_cols(keys)).agg(*aggs)
    return out.withColumn("range_text",
                          F.format_string(f"%d-%d{unit}", F.col("low"), F.col("high")))


def numeric_summary(df: DataFrame, keys: Sequence[str] | str, value: str) -> DataFrame:
    """Count, sum, minimum, maximum and mean of ``value`` per key."""
    return df.groupBy(*_cols(keys)).agg(
        F.count(value).alias("n"), F.sum(value).alias("sum_value"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"))


def group_argmax(df: DataFrame, keys: Sequence[str] | str, value: str,
                 tie_break: Sequence[str] | str = (), payload: Sequence[str] = (),
                 ) -> DataFrame:
    """The row with the greatest ``value`` per key; ties go to the smallest
    ``tie_break`` columns (in order).

    ``min_by`` over the ordering struct ``(-value, tie_break...)`` keeps one
    candidate per key in each task's partial aggregate, so a hot key never
    gathers its rows in one place.
    """
    tie = _cols(tie_break)
    cols = list(dict.fromkeys([value, *tie, *payload]))
    order = F.struct((-F.col(value).cast("bigint")).alias("_neg"), *[F.col(c) for c in tie])
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best")
    return (df.where(F.col(value).isNotNull())
            .groupBy(*_cols(keys)).agg(best)
            .select(*_cols(keys), *[F.col(f"_best.{c}").alias(c) for c in cols]))


def banded_argmax(df: DataFrame, keys: Sequence[str] | str, band_source: str, value: str,
                  tie_break: Sequence[str] | str = (), bounds: Sequence[int] = (20, 50),
                  band_col: str = "band", payload: Sequence[str] = ()) -> DataFrame:
    """Best row per (band of ``band_source``, keys), bands from inclusive bounds."""
    banded = df.withColumn(band_col, assign_band(band_source, bounds))
    return group_argmax(banded, [band_col, *_cols(keys)], value, tie_break, payload)


def assign_band(value: Column | str, bounds: Sequence[int] = (20, 50)) -> Column:
    """Band index of a value with inclusive upper bounds.

    With bounds ``(20, 50)``: values up to 20 give 0, 21 to 50 give 1 and
    larger values give 2.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        expr = F.when(v <= bounds[i], F.lit(i)).otherwise(expr)
    return expr.cast("int")


def assign_list_band(value: Column | str, values: Sequence[str]) -> Column:
    """Index of the value in ``values``, or ``len(values)`` for anything else."""
    v = F.col(value) if isinstance(value, str) else value
    expr = F.lit(len(values))
    for i in reversed(range(len(values))):
        expr = F.when(v == values[i], F.lit(i)).otherwise(expr)
    return expr.cast("int")
