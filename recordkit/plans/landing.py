"""Landing-table maintenance: removing re-delivered copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.sinks import check_output
from recordkit.sources import read_landing, read_line_files, read_table

# The feeds that the landing report covers.
FEEDS = ["corpus_lines", "weather_lines", "station_lines", "reading_lines", "citation_lines",
         "mail_lines", "account_lines", "score_lines", "search_lines", "salary_lines",
         "measure_lines", "pair_lines", "reprint_lines", "patent_lines", "named_score_lines",
         "named_search_lines"]


def remove_copies(lines: DataFrame) -> DataFrame:
    """One row per ``(path, offset)`` with its line, landing time and copies.

    Copies of a line are identical rows, so the line text joins the grouping
    key; the aggregate then needs no string buffer and runs as a hash
    aggregate with a map-side partial count.
    """
    return (lines.groupBy("path", "offset", "line")
            .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies"))
            .select("path", "offset", "line", "landed_at", "copies"))


def landing_duplicate_removal(spark: SparkSession, tables_dir: str,
                              table: str = "corpus_lines") -> DataFrame:
    """Distinct lines of one landing table with their copy counts."""
    return remove_copies(read_table(spark, tables_dir, table).select(
        "path", "offset", "line", "landed_at"))


def run_landing_duplicate_removal(spark: SparkSession, input_path: str, output: str
                                  ) -> DataFrame:
    """Write the de-duplicated landing table (with ``copies``) as Parquet."""
    check_output(output, [input_path])
    result = remove_copies(read_landing(spark, input_path))
    result.write.mode("overwrite").parquet(output)
    return result


def feed_report(lines: DataFrame) -> DataFrame:
    """Per landing day: files, distinct lines, re-delivered copies and bytes of the lines."""
    size = F.octet_length("line").cast("bigint") + 1
    each = lines.groupBy("path", "offset", size.alias("size"),
                         F.to_date("landed_at").alias("landing_day")).agg(F.count("*").alias("n"))
    per_file = each.groupBy("path", "landing_day").agg(
        F.count("*").alias("lines"), F.sum(F.col("n") - 1).alias("copies"), F.sum("size").alias("bytes"))
    return per_file.groupBy("landing_day").agg(
        F.count("*").alias("files"), *[F.sum(c).alias(c) for c in ("lines", "copies", "bytes")])


def landing_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of all feeds, to spot missing, short or repeated deliveries."""
    reports = [feed_report(read_table(spark, tables_dir, feed)).select(F.lit(feed).alias("feed"), "*")
               for feed in FEEDS]
    return reduce(DataFrame.unionByName, reports)


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

CORPUS_COPIES_SQL = """select path, "offset", any_value(line) as line, min(landed_at) as landed_at,
       count(*) as copies
from corpus_lines group by path, "offset\""""


def run_text_landing_table(spark: SparkSession, folder: str, output: str, relative: bool = False) -> DataFrame:
    """Write the lines of a folder of text files as a landing table (Parquet); a rerun replaces it."""
    folder = folder.removeprefix("text:")
    check_output(output, [folder])
    read_line_files(spark, folder, relative=relative).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
