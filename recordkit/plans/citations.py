"""Jobs over patent citation lines (``citation_lines``): ``citing,cited``.

The inversion job reads lines literally (cut at the first comma). The graph
jobs use *valid pairs*: both sides trimmed of spaces and double quotes, exactly
one comma, both sides all ASCII digits; headers and broken lines drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators import graph, ordering
from recordkit.plans import sql_parts as sp
from recordkit.operators import text as tops
from recordkit.sinks import write_text
from recordkit.sources import (
    delivered_lines, distinct_lines, read_key_value, read_landing, read_lines,
)

TABLE = "citation_lines"


def citation_pairs(lines: DataFrame) -> DataFrame:
    """``(citing, cited)`` text cut at the first comma, nothing trimmed."""
    return read_key_value(lines, ",", "citing", "cited")


def invert_citations(lines: DataFrame) -> DataFrame:
    """One row per cited text with the sorted list of its citing texts."""
    return tops.invert_edges(citation_pairs(lines), "citing", "cited", "citers")


def citation_inversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents mapped to the sorted list of patents citing them (repeats kept)."""
    return invert_citations(read_lines(spark, tables_dir, TABLE))


def run_citation_inversion(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write ``cited TAB citing,citing,...`` lines."""
    result = invert_citations(distinct_lines(read_landing(spark, input_path)))
    write_text(result, output, ["cited", "citers"], inputs=[input_path])
    return result


def valid_pairs(lines: DataFrame) -> DataFrame:
    """Numeric ``(citing, cited)`` pairs, one per valid line (repeats kept)."""
    parts = F.split("line", ",")
    strip = r'^[ "]+|[ "]+\z'
    left = F.regexp_replace(F.get(parts, 0), strip, "")
    right = F.regexp_replace(F.get(parts, 1), strip, "")
    ok = (F.size(parts) == 2) & left.rlike(r"^[0-9]+\z") & right.rlike(r"^[0-9]+\z")
    return lines.where(ok).select(left.try_cast("bigint").alias("citing"),
                                  right.try_cast("bigint").alias("cited")).where(
        F.col("citing").isNotNull() & F.col("cited").isNotNull())


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_pairs(read_lines(spark, tables_dir, TABLE))


def citation_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the patents around each patent are linked among themselves."""
    # Copies of a line repeat a link, which counts once anyway.
    pairs = valid_pairs(delivered_lines(spark, tables_dir, TABLE))
    return graph.triangles(pairs, "citing", "cited", "patent")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid pairs; copies of a line add nothing to a set of pairs,
    so the lines are read as delivered."""
    return valid_pairs(delivered_lines(spark, tables_dir, TABLE)).distinct()


def most_cited(pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most cited patents; ties to the smaller patent number."""
    counts = pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("citations"))
    return ordering.top_n(counts, [F.desc("citations"), F.asc("cited")], n).select(
        "rank", "cited", "citations")


def top_cited_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most cited patents with their citation counts."""
    return most_cited(_pairs(spark, tables_dir))


def citation_degree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patent: distinct patents it cites and distinct patents citing it."""
    return graph.degrees(_edges(spark, tables_dir), "citing", "cited", "patent")


def co_citation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of patents cited by the same patents, with that count."""
    return graph.co_targets(_edges(spark, tables_dir), "citing", "cited")


def citation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected citation graph."""
    edges = _edges(spark, tables_dir)
    return graph.connected_components(edges, "citing", "cited", "patent", "component")


def citation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary importance (PageRank, damping 0.85) of every patent."""
    edges = _edges(spark, tables_dir)
    return graph.pagerank(edges, "citing", "cited", "patent", "score")


def citation_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest citation hops from every patent to the most cited patent."""
    pairs = _pairs(spark, tables_dir)
    target = most_cited(pairs, 1).select(F.col("cited").alias("target"))
    return graph.hops_to_target(_edges(spark, tables_dir), "citing", "cited", target,
                                "patent", "hops")


def year_cohorts(pairs: DataFrame, grants: DataFrame) -> DataFrame:
    """Citations per grant year of the cited patent and years between the two grants.

    ``grants`` has ``patent, year``. Citations are added up per cited patent and
    citing year before the cited patent's year is looked up, so that patents
    cited very often don't make one large join partition.
    """
    years = grants.groupBy("patent").agg(F.min("year").alias("year"))
    citing = years.select(F.col("patent").alias("citing"), F.col("year").alias("citing_year"))
    cited = years.select(F.col("patent").alias("cited"), F.col("year").alias("cohort"))
    counts = pairs.join(citing, "citing", "left").groupBy("cited", "citing_year").agg(
        F.count("*").alias("n"))
    sizes = years.groupBy(F.col("year").alias("cohort")).agg(F.count("*").alias("cohort_patents"))
    return (counts.join(cited, "cited", "left")
            .groupBy("cohort", F.try_subtract("citing_year", "cohort").alias("age"))
            .agg(F.sum("n").alias("citations")).join(sizes, "cohort", "left")
            .select(F.col("cohort").try_cast("int").alias("cohort"),
                    F.col("age").try_cast("int").alias("age"), "citations",
                    "cohort_patents"))


def citation_year_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation age per grant-year cohort."""
    grants = valid_pairs(read_lines(spark, tables_dir, "patent_lines")).toDF("patent", "year")
    return year_cohorts(_pairs(spark, tables_dir), grants)


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

_LINES = f"with l as ({sp.distinct_lines('citation_lines')})"

CITATION_INVERSION_SQL = f"""{_LINES},
p as (select split_part(line, ',', 1) as citing,
             case when strpos(line, ',') > 0 then substr(line, strpos(line, ',') + 1) else '' end
             as cited from l)
select cited, list(citing order by citing) as citers from p group by cited"""

_VALID = f"""{_LINES},
s as (select string_split(line, ',') as f from l),
t as (select regexp_replace(f[1], '^[ "]+|[ "]+$', '', 'g') as a,
             regexp_replace(f[2], '^[ "]+|[ "]+$', '', 'g') as b from s where len(f) = 2),
v as (select cast(a as bigint) as citing, cast(b as bigint) as cited from t
      where regexp_full_match(a, '[0-9]+') and regexp_full_match(b, '[0-9]+'))"""

TOP_CITED_SQL = f"""{_VALID},
c as (select cited, count(*) as citations from v group by cited)
select cast(row_number() over (order by citations desc, cited) as integer) as rank, cited, citations
from c order by citations desc, cited limit 10"""

DEGREES_SQL = f"""{_VALID}, e as (select distinct citing, cited from v),
o as (select citing as patent, count(*) as out_degree from e group by 1),
i as (select cited as patent, count(*) as in_degree from e group by 1)
select patent, coalesce(out_degree, 0) as out_degree, coalesce(in_degree, 0) as in_degree
from o full outer join i using (patent)"""

CO_CITATION_SQL = f"""{_VALID}, e as (select distinct citing, cited from v)
select x.cited as a, y.cited as b, count(*) as together
from e x join e y on x.citing = y.citing and x.cited < y.cited group by 1, 2"""
