"""Jobs over integer pair lines (``pair_lines``): total sort and grouped sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions import numbers, text as tx
from recordkit.plans import sql_parts as sp
from recordkit.operators import ordering
from recordkit.sinks import check_rejects, write_rejects, write_text
from recordkit.sources import distinct_lines, read_landing, read_lines

TABLE = "pair_lines"


def parse_sort_values(lines: DataFrame) -> DataFrame:
    """``value`` = first field as a 32-bit integer (NULL when it is not one).

    Trailing whitespace is removed and the line split at runs of space or tab;
    a leading separator gives an empty first field.
    """
    parts = tx.split_fields("line", separator=r"[ \t]+")
    return lines.withColumn("value", numbers.parse_int(F.get(parts, 0)))


def integer_sort(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(rank, value, line)`` in ascending value order, ties by path, offset."""
    good = parse_sort_values(lines).where(F.col("value").isNotNull())
    ranked = ordering.ranked_sort(good.select("value", "line", "path", "offset"),
                                  ["value", "path", "offset"], "rank", partitions)
    return ranked.select("rank", "value", "line")


def integer_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer lines ranked in ascending numeric order, duplicates kept."""
    return integer_sort(read_lines(spark, tables_dir, TABLE))


def run_integer_sort(spark: SparkSession, input_path: str, output: str,
                     partitions: int | None = None, on_bad: str = "reject") -> DataFrame:
    """Write the lines in one global ascending order; rejects to a side output.

    The output is range-partitioned: part files in name order hold the lines
    in total order, with no single-task bottleneck.
    """
    parsed = parse_sort_values(distinct_lines(read_landing(spark, input_path)))
    good = parsed.where(F.col("value").isNotNull())
    rejects = parsed.where(F.col("value").isNull())
    check_rejects(rejects, on_bad)
    n = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordering.total_sort(good, ["value", "path", "offset"], n)
    write_text(ordered, output, ["line"], inputs=[input_path])
    write_rejects(rejects, output, on_bad)
    return ordered.select("value", "line")


def parse_pairs(lines: DataFrame) -> DataFrame:
    """``first``, ``second`` (0 when absent) and ``status`` of each line.

    Tokens are runs of non-separator characters. Blank lines have status
    ``blank``; lines whose first or second token is not a 32-bit integer have
    status ``reject``; the rest are ``ok``. Further tokens are ignored.
    """
    toks = tx.tokens("line")
    first_raw, second_raw = F.get(toks, 0), F.get(toks, 1)
    first, second = numbers.parse_int(first_raw), numbers.parse_int(second_raw)
    status = (F.when(F.size(toks) == 0, "blank")
              .when(first.isNull(), "reject")
              .when(second_raw.isNotNull() & second.isNull(), "reject")
              .otherwise("ok"))
    return lines.select("path", "offset", "line", first.alias("first"),
                        F.coalesce(second, F.lit(0)).alias("second"), status.alias("status"))


def secondary_sort(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows grouped by ``first`` and ordered by ``second``, with their position.

    All rows of one ``first`` value share a partition, sorted by ``second``,
    then path and offset; ``pos`` is the 1-based position inside the group.
    """
    good = parse_pairs(lines).where(F.col("status") == "ok")
    return ordering.secondary_sort(good, "first", ["second", "path", "offset"], "pos",
                                   partitions)


def secondary_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs grouped by first value, each group ordered by second value."""
    return secondary_sort(read_lines(spark, tables_dir, TABLE)).select("first", "second", "pos")


def run_secondary_sort(spark: SparkSession, input_path: str, output: str,
                       partitions: int | None = None, on_bad: str = "reject") -> DataFrame:
    """Write ``first TAB second`` where each first value sits in one file."""
    lines = distinct_lines(read_landing(spark, input_path))
    rejects = parse_pairs(lines).where(F.col("status") == "reject")
    check_rejects(rejects, on_bad)
    result = secondary_sort(lines, int(partitions) if partitions else None)
    write_text(result, output, ["first", "second"], inputs=[input_path])
    write_rejects(rejects, output, on_bad)
    return result.select("first", "second", "pos")


def pair_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first value: rows, smallest and largest second value."""
    good = parse_pairs(read_lines(spark, tables_dir, TABLE)).where(F.col("status") == "ok")
    return good.groupBy("first").agg(F.count(F.lit(1)).alias("n"),
                                     F.min("second").alias("min_second"),
                                     F.max("second").alias("max_second"))


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

_LINES = f"with l as ({sp.distinct_lines('pair_lines')})"

INTEGER_SORT_SQL = f"""{_LINES},
v as (select path, "offset", line,
             {sp.parse_int("string_split_regex(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t]+')[1]")}
             as value from l)
select row_number() over (order by value, path, "offset") as rank, value, line
from v where value is not null"""

_PAIRS = f"""{_LINES}, t as (select path, "offset", {sp.TOKENS} as toks from l),
p as (select path, "offset", {sp.parse_int('toks[1]')} as first,
             {sp.parse_int('toks[2]')} as second_v, toks[2] as second_raw from t where len(toks) > 0),
k as (select path, "offset", first, coalesce(second_v, 0) as second from p
      where first is not null and (second_raw is null or second_v is not null))"""

SECONDARY_SORT_SQL = f"""{_PAIRS}
select first, second, row_number() over (partition by first order by second, path, "offset") as pos
from k"""

PAIR_GROUP_SUMMARY_SQL = f"""{_PAIRS}
select first, count(*) as n, min(second) as min_second, max(second) as max_second
from k group by first"""
