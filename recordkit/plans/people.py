"""Jobs over person records: accounts, exam scores and search indexes.

* ``account_lines``: ``name location followers friends statuses`` (whitespace).
* ``score_lines``: ``name<tab>age<tab>gender<tab>score`` where ``<tab>`` is the
  five literal characters, not a tab character.
* ``search_lines``: ``name gender index`` (whitespace).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions import numbers, text as tx
from recordkit.plans import sql_parts as sp
from recordkit.operators import aggregates as agg
from recordkit.operators import filters
from recordkit.operators import ordering
from recordkit.sinks import check_rejects, write_rejects, write_routed
from recordkit.sources import delivered_lines, distinct_lines, read_landing, read_lines

ACCOUNTS = "account_lines"
SCORES = "score_lines"
SEARCHES = "search_lines"

# Literal field separator of score lines.
SCORE_SEPARATOR = "<tab>"
# Metrics of an account line and their 1-based field numbers.
ACCOUNT_METRICS = [("follower", 3), ("friend", 4), ("statuses", 5)]
# Age bands: up to 20, 21 to 50, above 50.
AGE_BOUNDS = (20, 50)
# Search index bands: up to 20, 21 to 50, above 50.
INDEX_BOUNDS = (20, 50)


# -- accounts ---------------------------------------------------------------

def account_metrics(lines: DataFrame) -> DataFrame:
    """``(metric, name, value)``: three rows per account line of 5+ fields.

    Values stay text exactly as written; repeated lines give repeated rows.
    """
    parts = tx.split_fields("line")
    wide = lines.where(F.size(parts) >= 5).select(
        F.get(parts, 0).alias("name"),
        *[F.get(parts, i - 1).alias(m) for m, i in ACCOUNT_METRICS])
    return filters.unpivot_metrics(wide, ["name"], [m for m, _ in ACCOUNT_METRICS]
                                   ).select("metric", "name", "value")


def account_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account lines unpivoted into follower, friend and statuses rows."""
    return account_metrics(read_lines(spark, tables_dir, ACCOUNTS))


def run_account_metrics(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write ``name TAB value`` lines into one folder per metric."""
    result = account_metrics(distinct_lines(read_landing(spark, input_path)))
    write_routed(result, output, "metric", ["name", "value"], inputs=[input_path])
    return result


def account_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: parsed count, unparsed count, minimum, maximum and mean."""
    m = account_metrics_job(spark, tables_dir).withColumn("v", numbers.parse_long("value"))
    return m.groupBy("metric").agg(
        F.count("v").alias("n"), F.count(F.when(F.col("v").isNull(), 1)).alias("unparsed"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"))


def account_top_followers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most followers (greatest count per name)."""
    parts = tx.split_fields("line")
    # The greatest count per name does not change with copies of a line.
    lines = delivered_lines(spark, tables_dir, ACCOUNTS).where(F.size(parts) >= 5)
    followers = lines.select(F.get(parts, 0).alias("name"),
                             numbers.parse_long(F.get(parts, 2)).alias("followers"))
    best = followers.where(F.col("followers").isNotNull()).groupBy("name").agg(
        F.max("followers").alias("followers"))
    return ordering.top_n(best, [F.desc("followers"), F.asc("name")], n).select(
        "rank", "name", "followers")


# -- scores -----------------------------------------------------------------

def parse_scores(lines: DataFrame) -> DataFrame:
    """Split at the literal separator and classify every line.

    ``reason`` is NULL for a good line, else the first failing check:
    ``field_count`` (not exactly 4 fields), ``age`` (not an integer),
    ``score`` (not an integer), ``name`` (empty).
    """
    parts = tx.split_literal("line", SCORE_SEPARATOR)
    age, score = numbers.parse_int(F.get(parts, 1)), numbers.parse_int(F.get(parts, 3))
    name = F.get(parts, 0)
    reason = (F.when(F.size(parts) != 4, "field_count")
              .when(~F.get(parts, 1).rlike(numbers.INTEGER_PATTERN), "age")
              .when(~F.get(parts, 3).rlike(numbers.INTEGER_PATTERN), "score")
              .when(name == "", "name"))
    return lines.select("path", "offset", "line", name.alias("name"), age.alias("age"),
                        F.get(parts, 2).alias("gender"), score.alias("score"),
                        (F.size(parts) == 4).alias("four_fields"), reason.alias("reason"))


def scored(lines: DataFrame) -> DataFrame:
    """Four-field lines with integer age and score, with their age band."""
    s = parse_scores(lines).where(F.col("four_fields") & F.col("age").isNotNull()
                                  & F.col("score").isNotNull())
    return s.withColumn("band", agg.assign_band("age", AGE_BOUNDS))


def banded_top_scorer(lines: DataFrame) -> DataFrame:
    """Top scorer per age band and gender; ties to smallest name, then age."""
    good = parse_scores(lines).where(F.col("four_fields") & F.col("age").isNotNull()
                                     & F.col("score").isNotNull())
    return agg.banded_argmax(good, "gender", "age", "score", ["name", "age"], AGE_BOUNDS
                             ).select("band", "gender", "name", "age", "score")


def banded_top_scorer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top scorer per age band and gender (copies cannot change the winner)."""
    return banded_top_scorer(delivered_lines(spark, tables_dir, SCORES))


def run_banded_top_scorer(spark: SparkSession, input_path: str, output: str,
                          on_bad: str = "reject") -> DataFrame:
    """Write ``name TAB age-N TAB gender-G TAB score-N`` into one folder per band."""
    lines = distinct_lines(read_landing(spark, input_path))
    rejects = parse_scores(lines).where(
        F.col("four_fields") & (F.col("age").isNull() | F.col("score").isNull()))
    check_rejects(rejects, on_bad)
    result = banded_top_scorer(lines)
    text = result.select(
        "band", "name", F.concat(F.lit("age-"), F.col("age")).alias("a"),
        F.concat(F.lit("gender-"), F.col("gender")).alias("g"),
        F.concat(F.lit("score-"), F.col("score")).alias("s"))
    write_routed(text, output, "band", ["name", "a", "g", "s"], inputs=[input_path])
    write_rejects(rejects, output, on_bad)
    return result


def score_band_gender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorers and mean score per age band and gender."""
    return scored(read_lines(spark, tables_dir, SCORES)).groupBy("band", "gender").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct score line with NULL reason when good, else why it is bad."""
    return parse_scores(read_lines(spark, tables_dir, SCORES)).select(
        "path", "offset", "line", "reason")


def run_quarantine(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write good lines to ``<output>/clean`` and bad ones to ``<output>/quarantine``."""
    checked = parse_scores(distinct_lines(read_landing(spark, input_path))).select(
        "path", "offset", "line", "reason")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        f"{output.rstrip('/')}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{output.rstrip('/')}/quarantine")
    return checked


# -- search indexes ------------------------------------------------------------

def parse_searches(lines: DataFrame) -> DataFrame:
    """``name``, ``gender`` and 32-bit ``search_index``; ``ok`` when usable."""
    parts = tx.split_fields("line")
    idx = numbers.parse_int(F.get(parts, 2))
    return lines.select("path", "offset", "line", F.get(parts, 0).alias("name"),
                        F.get(parts, 1).alias("gender"), idx.alias("search_index"),
                        ((F.size(parts) >= 3) & idx.isNotNull()).alias("ok"))


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_searches(read_lines(spark, tables_dir, SEARCHES)).where("ok")


def top_search(searches: DataFrame) -> DataFrame:
    """Per gender: the greatest index and the smallest name holding it."""
    return agg.group_argmax(searches, "gender", "search_index", ["name"]).select(
        "gender", "name", F.col("search_index").alias("max_index"))


def top_search_by_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name with the highest search index per gender (copies cannot change it)."""
    return top_search(parse_searches(delivered_lines(spark, tables_dir, SEARCHES)).where("ok"))


def run_top_search_by_gender(spark: SparkSession, input_path: str, output: str,
                             on_bad: str = "reject") -> DataFrame:
    """Write ``name TAB gender TAB index``; ``female`` in one folder, the rest in another."""
    parsed = parse_searches(distinct_lines(read_landing(spark, input_path)))
    check_rejects(parsed.where(~F.col("ok")), on_bad)
    result = top_search(parsed.where("ok"))
    routed = result.withColumn(
        "part", F.when(F.col("gender") == "female", "female").otherwise("other"))
    write_routed(routed, output, "part", ["name", "gender", "max_index"], inputs=[input_path])
    write_rejects(parsed.where(~F.col("ok")), output, on_bad)
    return result


def search_top3_per_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest search indexes per gender."""
    top = ordering.top_n_per_group(
        _searches(spark, tables_dir), ["gender"],
        [F.desc("search_index"), F.asc("name"), F.asc("path"), F.asc("offset")], 3)
    return top.select("gender", "rank", "name", "search_index")


def search_index_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search lines per index band and gender."""
    s = _searches(spark, tables_dir).withColumn(
        "band", agg.assign_band("search_index", INDEX_BOUNDS))
    return s.groupBy("band", "gender").agg(F.count(F.lit(1)).alias("n"))


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

_ACCOUNTS = f"""with l as ({sp.distinct_lines('account_lines')}),
p as (select {sp.FIELDS} as f from l where len({sp.FIELDS}) >= 5)"""

ACCOUNT_METRICS_SQL = f"""{_ACCOUNTS}
select 'follower' as metric, f[1] as name, f[3] as value from p
union all select 'friend', f[1], f[4] from p
union all select 'statuses', f[1], f[5] from p"""

ACCOUNT_METRIC_SUMMARY_SQL = f"""{_ACCOUNTS},
m as (select 'follower' as metric, f[3] as value from p
      union all select 'friend', f[4] from p union all select 'statuses', f[5] from p),
v as (select metric, {sp.parse_int('value', 'bigint')} as v from m)
select metric, count(v) as n, count(*) filter (where v is null) as unparsed, min(v) as min_value,
       max(v) as max_value, avg(v) as mean_value
from v group by metric"""

TOP_FOLLOWERS_SQL = f"""{_ACCOUNTS},
b as (select f[1] as name, max({sp.parse_int('f[3]', 'bigint')}) as followers from p
      where {sp.parse_int('f[3]', 'bigint')} is not null group by f[1])
select cast(row_number() over (order by followers desc, name) as integer) as rank, name, followers
from b order by followers desc, name limit 10"""

_SCORES = f"""with l as ({sp.distinct_lines('score_lines')}),
p as (select path, "offset", line,
             string_split(regexp_replace(line, '(<tab>)+$', ''), '<tab>') as f from l),
c as (select path, "offset", line, f[1] as name, {sp.parse_int('f[2]')} as age, f[3] as gender,
             {sp.parse_int('f[4]')} as score, len(f) as n from p),
ok as (select *, case when age <= 20 then 0 when age <= 50 then 1 else 2 end as band
       from c where n = 4 and age is not null and score is not null)"""

BANDED_TOP_SCORERS_SQL = f"""{_SCORES},
r as (select *, row_number() over (partition by band, gender order by score desc, name, age) as k
      from ok)
select band, gender, name, age, score from r where k = 1"""

SCORE_BAND_STATS_SQL = f"""{_SCORES}
select band, gender, count(*) as n, avg(score) as mean_score from ok group by band, gender"""

SCORE_QUARANTINE_SQL = f"""{_SCORES}
select path, "offset", line,
       case when n <> 4 then 'field_count' when age is null then 'age'
            when score is null then 'score' when name = '' then 'name' end as reason
from c"""

_SEARCHES = f"""with l as ({sp.distinct_lines('search_lines')}),
p as (select path, "offset", {sp.FIELDS} as f from l),
ok as (select path, "offset", f[1] as name, f[2] as gender, {sp.parse_int('f[3]')} as search_index
       from p where len(f) >= 3 and {sp.parse_int('f[3]')} is not null)"""

TOP_SEARCH_SQL = f"""{_SEARCHES},
r as (select *, row_number() over (partition by gender order by search_index desc, name) as k
      from ok)
select gender, name, search_index as max_index from r where k = 1"""

SEARCH_TOP3_SQL = f"""{_SEARCHES},
r as (select *, cast(row_number() over (partition by gender
                     order by search_index desc, name, path, "offset") as integer) as rank from ok)
select gender, rank, name, search_index from r where rank <= 3"""

SEARCH_BANDS_SQL = f"""{_SEARCHES}
select case when search_index <= 20 then 0 when search_index <= 50 then 1 else 2 end as band,
       gender, count(*) as n
from ok group by 1, 2"""
