"""Run any file-to-file job by name.

    python -m recordkit <job> --input <landing table> [--input <second>] \\
        --output <folder> [--param key=value ...] [--master local[8]] [--explain]

Inputs are landing tables (Parquet folders or files with ``path, offset,
line, landed_at``) or, written as ``text:<path>``, plain text files; each batch job replaces its output folder. The
``stream_*`` jobs take the folder where landing files arrive and keep their
state and results in the output folder, processing only what landed since the
previous run. ``python -m recordkit --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.plans import (
    citations, corpus, landing, mail, measures, pairs, people, salary, stations, weather,
)
from recordkit.session import build_session, scratch_path
from recordkit.streaming import jobs as stream
from recordkit.streaming import silence
from recordkit.sources import table_path


@dataclass(frozen=True)
class Job:
    """A file-to-file job: ``run(spark, *inputs, output, **params)``."""
    run: Callable[..., DataFrame]
    inputs: int
    about: str


JOBS: dict[str, Job] = {
    "word_count": Job(corpus.run_word_count, 1, "word TAB count over all tokens"),
    "inverted_index": Job(corpus.run_inverted_index, 1, "word TAB doc:count postings"),
    "anagram": Job(corpus.run_anagram, 1, "sorted key TAB words"),
    "text_file_ingest": Job(corpus.run_text_file_ingest, 1, "files table (Parquet)"),
    "ingest_files": Job(corpus.run_ingest_files, 1, "whole files by path pattern (Parquet)"),
    "dept_max": Job(measures.run_dept_max, 1, "dept TAB max, floored at 0"),
    "key_mean": Job(measures.run_key_mean, 1, "key TAB mean"),
    "top_clicks": Job(measures.run_top_clicks, 1, "lines of the 3 largest click counts"),
    "integer_sort": Job(pairs.run_integer_sort, 1, "integer lines in total order"),
    "secondary_sort": Job(pairs.run_secondary_sort, 1, "pairs grouped by first, by second"),
    "salary_range": Job(salary.run_salary_range, 1, "experience TAB low-highk"),
    "station_temperature_mean": Job(weather.run_station_temperature_mean, 1,
                                    "station TAB truncated mean"),
    "weather_table": Job(weather.run_weather_table, 1, "typed hourly readings (Parquet)"),
    "station_join": Job(stations.run_station_join, 2,
                        "directory and readings joined (kind=lookup|shuffle|one_to_many|"
                        "prefiltered)"),
    "account_metrics": Job(people.run_account_metrics, 1, "name TAB value per metric"),
    "banded_top_scorer": Job(people.run_banded_top_scorer, 1, "top scorer per band, gender"),
    "score_quarantine": Job(people.run_quarantine, 1, "clean and quarantined score lines"),
    "top_search_by_gender": Job(people.run_top_search_by_gender, 1,
                                "top search index per gender"),
    "mail_provider": Job(mail.run_mail_provider, 1, "address TAB count per provider"),
    "mail_count_by_domain": Job(mail.run_mail_count_by_domain, 1,
                                "normalised address TAB count per domain"),
    "citation_inversion": Job(citations.run_citation_inversion, 1, "cited TAB citers"),
    "landing_duplicate_removal": Job(landing.run_landing_duplicate_removal, 1,
                                     "distinct landing rows with copies (Parquet)"),
    "text_landing_table": Job(landing.run_text_landing_table, 1,
                              "landing table of a folder of text files (Parquet)"),
    # Incremental jobs: the input is the folder where landing files arrive, the
    # output the job's state folder; each run processes what landed since the last.
    "stream_provider_counts": Job(stream.run_provider_counts, 1,
                                  "running address counts per provider"),
    "stream_station_means": Job(stream.run_station_means, 1, "running station means"),
    "stream_current_conditions": Job(stream.run_current_conditions, 1,
                                     "latest temperature per station"),
    "stream_hourly_word_counts": Job(stream.run_hourly_word_counts, 1,
                                     "word counts per landing hour"),
    "stream_word_totals": Job(stream.run_word_totals, 1, "running word totals"),
    "stream_file_ingest": Job(stream.run_file_ingest, 1, "files table, new files only"),
    "stream_silent_stations": Job(silence.run_silent_stations, 1,
                                  "alerts for stations silent for a week"),
    "stream_directory_upsert": Job(stream.run_directory_upsert, 1,
                                   "current station directory"),
}


def run_job(spark: SparkSession, name: str, inputs: list[str], output: str,
            **params: str) -> DataFrame:
    """Run job ``name`` on ``inputs``, writing to ``output``; returns its result."""
    job = JOBS[name]
    if len(inputs) != job.inputs:
        raise ValueError(f"job {name!r} takes {job.inputs} input(s), got {len(inputs)}")
    return job.run(spark, *inputs, output, **params)


def job_launcher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the word-count job through the launcher and read its text output back.

    The output folder is a fresh folder under the shared checkpoint folder;
    the result is the ``word TAB count`` lines parsed into columns.
    """
    output = scratch_path(spark, "launcher-word-count")
    run_job(spark, "word_count", [table_path(tables_dir, corpus.TABLE)], output)
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(output).select(F.get(parts, 0).alias("word"),
                                          F.get(parts, 1).cast("bigint").alias("count"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--input", action="append", default=[])
    parser.add_argument("--output")
    parser.add_argument("--param", action="append", default=[], help="key=value")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the job's result")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:28s} {job.about}")
        return 0
    if not args.output:
        parser.error("--output is required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, app_name=f"recordkit-{args.job}")
    result = run_job(spark, args.job, args.input, args.output, **params)
    if args.explain:
        result.explain("formatted")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
