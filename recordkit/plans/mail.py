"""Jobs over e-mail address lines (``mail_lines``).

Two provider rules exist:

* ``first_dot``: the provider is the text strictly between the first ``@`` and
  the first ``.`` of the whole line; lines whose first ``@`` is not before the
  first ``.`` are dropped (so ``j.d@x.com`` and ``a@host`` go, and a line with
  no ``@`` keeps the text before its first dot).
* ``domain``: the address is trimmed and lower-cased, must hold exactly one
  ``@`` with text on both sides, and the provider is the first label after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions import text as tx
from recordkit.operators import text as tops
from recordkit.operators import similar
from recordkit.plans import sql_parts as sp
from recordkit.sinks import write_routed
from recordkit.sources import distinct_lines, read_landing, read_lines

TABLE = "mail_lines"


def first_dot_provider(lines: DataFrame) -> DataFrame:
    """``(provider, address)`` for kept lines under the first-dot rule."""
    a = F.instr("line", "@") - 1   # 0-based position, -1 when absent
    d = F.instr("line", ".") - 1
    provider = F.substring(F.col("line"), a + 2, d - a - 1)
    return lines.where(a < d).select(provider.alias("provider"), F.col("line").alias("address"))


def provider_counts(lines: DataFrame) -> DataFrame:
    """Lines per address with the address's provider (first-dot rule)."""
    return tops.count_by_provider(lines.select(F.col("line").alias("address")), "address",
                                  "first_dot")


def mail_provider_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each address and tag it with its provider (first-dot rule)."""
    return provider_counts(read_lines(spark, tables_dir, TABLE))


def run_mail_provider(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write ``address TAB count`` lines into one folder per provider."""
    result = provider_counts(distinct_lines(read_landing(spark, input_path)))
    write_routed(result, output, "provider", ["address", "count"], inputs=[input_path])
    return result


def provider_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: distinct addresses and their lines."""
    counts = mail_provider_job(spark, tables_dir)
    return counts.groupBy("provider").agg(F.count(F.lit(1)).alias("addresses"),
                                          F.sum("count").alias("lines"))


def approx_distinct_addresses(spark: SparkSession, tables_dir: str,
                              lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per provider.

    With ``2**lg_k`` buckets (lg_k 14) the standard error is about 0.8%, so the
    estimate is within 5% with probability far above 0.95. Copies of a line
    cannot change a distinct count, so the table is read without
    de-duplication; the provider set is exact because it is the grouping key.
    """
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/{TABLE}.parquet").select("line")
    sketch = F.hll_sketch_agg("address", lg_k)
    return first_dot_provider(lines).groupBy("provider").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("est_addresses"))


def domain_addresses(lines: DataFrame) -> DataFrame:
    """Addresses under the domain rule with ``provider`` and ``reason``.

    ``reason`` is NULL for a good address, else why it was rejected.
    """
    addr = tx.lower_code_points(F.regexp_replace("line", r"^\s+|\s+$", ""))
    at_count = F.size(F.split(addr, "@")) - 1
    local = F.substring_index(addr, "@", 1)
    host = F.substring_index(addr, "@", -1)
    provider = F.substring_index(host, ".", 1)
    reason = (F.when(at_count != 1, "at_count")
              .when((local == "") | (host == ""), "empty_side")
              .when(provider == "", "empty_provider"))
    return lines.select("path", "offset", "line", addr.alias("address"),
                        provider.alias("provider"), reason.alias("reason"))


def mail_rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines rejected under the domain rule, per reason, with one example line each."""
    bad = domain_addresses(read_lines(spark, tables_dir, TABLE)).where(
        F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                     F.min("line").alias("example"))


def mail_count_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per normalised address with its provider (domain rule)."""
    good = domain_addresses(read_lines(spark, tables_dir, TABLE)).where(
        F.col("reason").isNull())
    return good.groupBy("provider", "address").agg(F.count(F.lit(1)).alias("count"))


def misspelt_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses one typing slip away from a more frequent one, with that one as suggestion."""
    counts = mail_count_by_domain(spark, tables_dir).select("address", F.col("count").alias("lines"))
    return similar.more_frequent_neighbours(counts, "address", "lines")


def run_mail_count_by_domain(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write ``address TAB count`` per provider; malformed lines to a side output."""
    checked = domain_addresses(distinct_lines(read_landing(spark, input_path)))
    result = checked.where(F.col("reason").isNull()).groupBy("provider", "address").agg(
        F.count(F.lit(1)).alias("count"))
    write_routed(result, output, "provider", ["address", "count"], inputs=[input_path])
    checked.where(F.col("reason").isNotNull()).select("path", "offset", "line", "reason") \
        .write.mode("overwrite").parquet(f"{output.rstrip('/')}/_rejects")
    return result


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

_FIRST_DOT = f"""with l as ({sp.distinct_lines('mail_lines')}),
k as (select line as address, strpos(line, '@') - 1 as a, strpos(line, '.') - 1 as d from l),
p as (select substring(address, a + 2, d - a - 1) as provider, address from k where a < d)"""

PROVIDER_COUNTS_SQL = f"""{_FIRST_DOT}
select provider, address, count(*) as count from p group by provider, address"""

PROVIDER_DISTINCT_SQL = f"""{_FIRST_DOT}
select provider, count(distinct address) as addresses, count(*) as lines from p group by provider"""

REJECTION_REASONS_SQL = f"""with l as ({sp.distinct_lines('mail_lines')}),
a as (select line, lower(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) as address from l),
s as (select line, len(string_split(address, '@')) - 1 as ats,
             split_part(address, '@', 1) as local,
             case when strpos(address, '@') > 0
                  then substr(address, length(address) - strpos(reverse(address), '@') + 2)
                  else address end as host from a),
c as (select line, case when ats <> 1 then 'at_count'
                        when local = '' or host = '' then 'empty_side'
                        when split_part(host, '.', 1) = '' then 'empty_provider' end as reason
      from s)
select reason, count(*) as lines, min(line) as example from c where reason is not null
group by reason"""

DOMAIN_COUNTS_SQL = f"""with l as ({sp.distinct_lines('mail_lines')}),
a as (select lower(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) as address from l),
s as (select address, split_part(address, '@', 1) as local,
             split_part(address, '@', 2) as host,
             len(string_split(address, '@')) - 1 as ats from a),
g as (select address, split_part(host, '.', 1) as provider from s
      where ats = 1 and local <> '' and host <> '')
select provider, address, count(*) as count from g where provider <> '' group by 1, 2"""
