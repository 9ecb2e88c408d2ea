"""Jobs over ``company experience range`` lines (``salary_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions import numbers, text as tx
from recordkit.plans import sql_parts as sp
from recordkit.operators import aggregates as agg
from recordkit.sinks import write_with_rejects
from recordkit.sources import delivered_lines, distinct_lines, read_landing, read_lines

TABLE = "salary_lines"


def parse_salary(lines: DataFrame) -> DataFrame:
    """Add company, experience, low, high and ``ok``.

    The range (field 3) is cut at its first ``-``; each side keeps only its
    ASCII digits and is read as an integer, so ``15k`` reads 15 and ``1.5k``
    reads 15. A line is ok with three or more fields, a ``-`` in the range and
    digits on both sides.
    """
    parts = tx.split_fields("line")
    rng = F.get(parts, 2)
    sides = F.split(rng, "-", 2)
    low = numbers.digits_only(F.get(sides, 0))
    high = numbers.digits_only(F.get(sides, 1))
    low_i = F.when(low != "", low.try_cast("int"))
    high_i = F.when(high != "", high.try_cast("int"))
    return lines.select(
        "path", "offset", "line",
        F.get(parts, 0).alias("company"), F.get(parts, 1).alias("experience"),
        low_i.alias("low"), high_i.alias("high"),
        ((F.size(parts) >= 3) & F.coalesce(rng.contains("-"), F.lit(False))
         & low_i.isNotNull() & high_i.isNotNull()).alias("ok"))


def salary_ranges(parsed: DataFrame) -> DataFrame:
    """Lowest low and highest high per experience level, as ``low-highk`` text."""
    return agg.range_envelope(parsed.where("ok"), "experience", "low", "high", "k")


def salary_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary envelope per experience level.

    The envelope is a minimum and a maximum, which copies of a line cannot
    change, so the lines are read as delivered.
    """
    return salary_ranges(parse_salary(delivered_lines(spark, tables_dir, TABLE))).select(
        "experience", "low", "high", "range_text")


def run_salary_range(spark: SparkSession, input_path: str, output: str,
                     on_bad: str = "reject") -> DataFrame:
    """Write ``experience TAB low-highk`` lines; rejects to a side output."""
    parsed = parse_salary(distinct_lines(read_landing(spark, input_path)))
    result = salary_ranges(parsed)
    write_with_rejects(result, parsed.where(~F.col("ok")), output,
                       ["experience", "range_text"], inputs=[input_path], on_bad=on_bad)
    return result


def salary_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary envelope and line count per company and experience level."""
    parsed = parse_salary(read_lines(spark, tables_dir, TABLE)).where("ok")
    return (agg.range_envelope(parsed, ["company", "experience"], "low", "high",
                               count_col="n")
            .select("company", "experience", "low", "high", "n"))


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

_PARSED = f"""with l as ({sp.distinct_lines('salary_lines')}),
p as (select {sp.FIELDS} as parts from l),
r as (select parts[1] as company, parts[2] as experience, parts[3] as rng, len(parts) as n from p),
s as (select company, experience, n, strpos(rng, '-') as dash,
             regexp_replace(split_part(rng, '-', 1), '[^0-9]', '', 'g') as lo,
             regexp_replace(substr(rng, strpos(rng, '-') + 1), '[^0-9]', '', 'g') as hi from r),
ok as (select company, experience, try_cast(lo as integer) as low, try_cast(hi as integer) as high
       from s where n >= 3 and dash > 0 and lo <> '' and hi <> ''
         and try_cast(lo as integer) is not null and try_cast(hi as integer) is not null)"""

SALARY_RANGES_SQL = f"""{_PARSED}
select experience, min(low) as low, max(high) as high,
       min(low) || '-' || max(high) || 'k' as range_text
from ok group by experience"""

SALARY_BY_COMPANY_SQL = f"""{_PARSED}
select company, experience, min(low) as low, max(high) as high, count(*) as n
from ok group by company, experience"""
