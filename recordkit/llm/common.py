"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.session import stored
from recordkit.sources import read_table

# ASCII white space: the characters that separate words everywhere in this package.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return read_table(spark, tables_dir, "documents")


def settled(df: DataFrame) -> DataFrame:
    """``df``, stored first unless it is read as it is from files or memory.

    After a shuffle, Spark may deal the same rows out differently each time they are
    computed. Operators that number the rows and look them up again need them to stay.
    """
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    return stored(df, "settled-rows") if "Exchange" in plan.getvalue() else df


# Column that tells the rows of a table apart where ids may be missing or repeated.
ROW = "__row"
PARALLELISM = "spark.sql.leafNodeDefaultParallelism"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number per row.

    A number is made of the task and the row's place in it, so reading the same
    files again gives the same numbers if they are split alike. Spark splits them
    by the cores of the executors it has just then; the setting keeps that number
    when executors are lost or join later. Rows that must be found again have to be
    :func:`settled` first.
    """
    spark = df.sparkSession
    if spark.conf.get(PARALLELISM, None) is None:
        spark.conf.set(PARALLELISM, str(spark.sparkContext.defaultParallelism))
    return df.withColumn(ROW, F.monotonically_increasing_id())


def without_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``df`` less the rows whose numbers are in the one column of ``rows``."""
    gone = stored(rows.toDF(ROW), "dropped-rows")
    return numbered(df).join(gone, ROW, "left_anti").select(*df.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """The words of ``text`` between runs of ASCII white space; none for NULL."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, BLANK_RUN)))


def without(text: Column, chars: str) -> Column:
    """``text`` with every character of ``chars`` removed."""
    return F.translate(text, chars, "")
