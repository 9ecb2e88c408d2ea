"""Row filters and reshaping used ahead of the aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.functions import text as tx
from recordkit.operators.aggregates import assign_band, assign_list_band


def drop_malformed(df: DataFrame, line: str = "line", separator: str | None = None,
                   literal: str | None = None, exactly: int | None = None,
                   at_least: int | None = None) -> DataFrame:
    """Keep lines whose field count (after trailing separators go) fits the bound.

    Fields are split at whitespace runs, at the regular expression
    ``separator``, or at the literal text ``literal``; a blank line has one
    empty field, so it fails any bound above one.
    """
    if literal is not None:
        parts = tx.split_literal(line, literal)
    elif separator is not None:
        parts = tx.split_fields(line, separator)
    else:
        parts = tx.split_fields(line)
    n = F.size(parts)
    if exactly is not None:
        df = df.where(n == exactly)
    if at_least is not None:
        df = df.where(n >= at_least)
    return df


def drop_sentinel(df: DataFrame, col: str, sentinel: int = -9999) -> DataFrame:
    """Rows whose value is present and is not the missing-value marker."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != sentinel))


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                    metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """One row per (id columns, metric) with the metric's value; no aggregation."""
    return df.unpivot(list(ids), list(metrics), metric_col, value_col)


def assign_bucket(df: DataFrame, col: str, bounds: Sequence[int] | None = None,
                  values: Sequence[str] | None = None, bucket_col: str = "bucket") -> DataFrame:
    """Add a bucket index: by inclusive upper ``bounds`` or by position in ``values``."""
    if bounds is not None:
        return df.withColumn(bucket_col, assign_band(col, bounds))
    return df.withColumn(bucket_col, assign_list_band(col, values or []))
