"""Jobs over ``key number`` lines (``measure_lines``).

The same lines serve as ``dept value`` for the maximum jobs, as ``key value``
for the mean and summary jobs and as ``item clicks`` for the top-clicks jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordkit.functions import numbers, text as tx
from recordkit.plans import sql_parts as sp
from recordkit.operators import aggregates as agg
from recordkit.operators import ordering
from recordkit.sinks import write_text, write_with_rejects
from recordkit.sources import delivered_lines, distinct_lines, read_landing, read_lines

TABLE = "measure_lines"


def parse_pairs(lines: DataFrame, value_parser=numbers.parse_long) -> DataFrame:
    """Add ``key`` (field 1), ``raw`` (field 2), parsed ``value`` and ``ok``.

    Fields come from splitting at whitespace runs after trailing whitespace is
    removed; a line is ok when it has two or more fields and field 2 parses.
    """
    parts = tx.split_fields("line")
    return (lines.withColumn("_parts", parts)
            .withColumn("key", F.get("_parts", 0))
            .withColumn("raw", F.get("_parts", 1))
            .withColumn("value", value_parser(F.col("raw")))
            .withColumn("ok", (F.size("_parts") >= 2) & F.col("value").isNotNull())
            .drop("_parts"))


def _parsed(spark: SparkSession, tables_dir: str, parser=numbers.parse_long) -> DataFrame:
    return parse_pairs(read_lines(spark, tables_dir, TABLE), parser)


def dept_max(parsed: DataFrame, floor: int | None = 0) -> DataFrame:
    """Largest value per department, never below ``floor`` when one is given."""
    good = parsed.where("ok").select(F.col("key").alias("dept"), "value")
    return agg.group_max(good, "dept", "value", floor=floor)


def dept_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest value per department, floored at zero (all-negative gives 0).

    A maximum does not change when a line is delivered twice, so the lines
    are read as delivered, without a de-duplication shuffle.
    """
    return dept_max(parse_pairs(delivered_lines(spark, tables_dir, TABLE)))


def dept_true_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest value per department with negatives kept (copies cannot matter)."""
    return dept_max(parse_pairs(delivered_lines(spark, tables_dir, TABLE)), floor=None)


def run_dept_max(spark: SparkSession, input_path: str, output: str,
                 floor: int | None = 0, on_bad: str = "reject") -> DataFrame:
    """Write ``dept TAB max`` lines; unparsable lines go to the reject output."""
    parsed = parse_pairs(distinct_lines(read_landing(spark, input_path)))
    result = dept_max(parsed, None if floor in (None, "none") else int(floor))
    write_with_rejects(result, parsed.where(~F.col("ok")), output, ["dept", "max_value"],
                       inputs=[input_path], on_bad=on_bad)
    return result


def key_mean(parsed: DataFrame) -> DataFrame:
    """True mean (any sign) and value count per key."""
    good = parsed.where("ok")
    return agg.group_mean(good, "key", "value", mean_col="mean", count_col="n")


def key_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the decimal value of each key."""
    return key_mean(_parsed(spark, tables_dir, numbers.parse_double))


def run_key_mean(spark: SparkSession, input_path: str, output: str,
                 on_bad: str = "reject") -> DataFrame:
    """Write ``key TAB mean`` lines; unparsable lines go to the reject output."""
    parsed = parse_pairs(distinct_lines(read_landing(spark, input_path)), numbers.parse_double)
    result = key_mean(parsed)
    write_with_rejects(result, parsed.where(~F.col("ok")), output, ["key", "mean"],
                       inputs=[input_path], on_bad=on_bad)
    return result


def measure_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key of every two-field line: valid count, rejects, sum, min, max, mean."""
    parsed = _parsed(spark, tables_dir, numbers.parse_double).where(F.col("raw").isNotNull())
    return parsed.groupBy("key").agg(
        F.count("value").alias("n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("rejected"),
        F.sum("value").alias("sum_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))


# -- top clicks ---------------------------------------------------------------

def _clicks(lines: DataFrame) -> DataFrame:
    parsed = parse_pairs(lines, numbers.parse_int).where("ok")
    return parsed.select("path", "offset", "line", F.col("value").alias("clicks"))


def top_clicks(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Lines holding the ``n`` largest distinct click counts, ranked ascending.

    Lines sharing a count collapse to the one with the greatest text.
    """
    top = ordering.top_n_distinct(clicks, "clicks", "line", n)
    return top.select("rank", "clicks", F.col("_pick").alias("line"))


def top_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three largest distinct click counts with one line each, ascending.

    Only the greatest line per distinct count survives, which copies of a
    line cannot change, so the lines are read as delivered.
    """
    return top_clicks(_clicks(delivered_lines(spark, tables_dir, TABLE)))


def run_top_clicks(spark: SparkSession, input_path: str, output: str, n: int = 3) -> DataFrame:
    """Write the winning lines in ascending click order into one file."""
    parsed = parse_pairs(distinct_lines(read_landing(spark, input_path)), numbers.parse_int)
    clicks = parsed.where("ok").select("path", "offset", "line",
                                       F.col("value").alias("clicks"))
    result = top_clicks(clicks, n)
    write_text(result.orderBy("rank"), output, ["line"], inputs=[input_path], single_file=True)
    return result


def top_clicks_keep_ties(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest click lines, ties kept as separate lines.

    Order: clicks, then line text, both descending, then path and offset; the
    chosen lines are ranked ascending (rank 1 is the smallest).
    """
    clicks = _clicks(read_lines(spark, tables_dir, TABLE))
    top = clicks.orderBy(F.desc("clicks"), F.desc("line"), "path", "offset").limit(n)
    asc = Window.orderBy("clicks", "line", F.desc("path"), F.desc("offset"))
    return top.select(F.row_number().over(asc).cast("int").alias("rank"), "clicks", "line")


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

_PARSED = f"""with l as ({sp.distinct_lines('measure_lines')}),
p as (select path, "offset", line, {sp.FIELDS} as parts from l),
f as (select *, parts[1] as key, parts[2] as raw, len(parts) >= 2 as wide from p)"""

DEPT_MAX_SQL = f"""{_PARSED}, v as (select key, {sp.parse_int('raw', 'bigint')} as v from f where wide)
select key as dept, greatest(max(v), 0) as max_value from v where v is not null group by key"""

DEPT_TRUE_MAX_SQL = f"""{_PARSED}, v as (select key, {sp.parse_int('raw', 'bigint')} as v from f where wide)
select key as dept, max(v) as max_value from v where v is not null group by key"""

KEY_MEANS_SQL = f"""{_PARSED}, v as (select key, {sp.parse_double('raw')} as v from f where wide)
select key, avg(v) as mean, count(v) as n from v where v is not null group by key"""

MEASURE_KEY_STATS_SQL = f"""{_PARSED}, v as (select key, {sp.parse_double('raw')} as v from f where wide)
select key, count(v) as n, count(*) filter (where v is null) as rejected, sum(v) as sum_value,
       min(v) as min_value, max(v) as max_value, avg(v) as mean_value
from v group by key"""

_CLICKS = f"""{_PARSED},
c as (select path, "offset", line, {sp.parse_int('raw')} as clicks from f where wide)"""

TOP_CLICKS_SQL = f"""{_CLICKS},
best as (select clicks, max(line) as line from c where clicks is not null group by clicks
         order by clicks desc limit 3)
select cast(row_number() over (order by clicks) as integer) as rank, clicks, line from best"""

TOP_CLICKS_WITH_TIES_SQL = f"""{_CLICKS},
best as (select * from c where clicks is not null
         order by clicks desc, line desc, path, "offset" limit 3)
select cast(row_number() over (order by clicks, line, path desc, "offset" desc) as integer) as rank,
       clicks, line
from best"""
