"""Laws the results obey, physical-plan properties, and the text sinks."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from landing_rows import landing
from recordkit import launcher
from recordkit.plans import corpus, pairs
from recordkit.sinks import write_routed, write_text
from recordkit.sources import distinct_lines, read_table
from reference import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_do_not_change_results(spark):
    tables = data_dir("odd")
    once = read_table(spark, tables, "corpus_lines").dropDuplicates(["path", "offset"])
    twice = once.unionByName(once)
    a = corpus.word_counts(distinct_lines(once)).collect()
    b = corpus.word_counts(distinct_lines(twice)).collect()
    assert sorted(a) == sorted(b)


def test_word_counts_sum_to_token_count(spark):
    tables = data_dir("sf0.01")
    total = corpus.word_count_job(spark, tables).agg(F.sum("count")).first()[0]
    tokens = corpus.token_stream(spark, tables).count()
    assert total == tokens


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir("sf0.01")
    lines = read_table(spark, tables, "pair_lines")
    a = pairs.integer_sort(distinct_lines(lines), partitions=2).collect()
    b = pairs.integer_sort(distinct_lines(lines.repartition(13)), partitions=11).collect()
    assert sorted(a) == sorted(b)
    assert [r["rank"] for r in sorted(a, key=lambda r: r["rank"])] == list(range(1, len(a) + 1))


def test_scan_reads_only_needed_columns(spark):
    import re
    df = corpus.word_count_job(spark, data_dir("sf0.01"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan_text(df))
    assert schemas == ["struct<path:string,offset:bigint,line:string>"]


def test_text_sink_round_trip(spark, workdir):
    lines = landing(spark, {"/c/a.txt": ["b a", "a"]})
    out = os.path.join(workdir, "wc")
    write_text(corpus.word_counts(lines), out, ["word", "count"])
    write_text(corpus.word_counts(lines), out, ["word", "count"])
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["a\t2", "b\t1"]


def test_routed_sink_writes_one_folder_per_value(spark, workdir):
    df = spark.createDataFrame([("qq", "a@qq.com", 2), ("www", "www.x.com", 1), ("", "a@.com", 1)],
                               "provider string, address string, count bigint")
    out = os.path.join(workdir, "routed")
    write_routed(df, out, "provider", ["address", "count"])
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "provider=*")))
    assert "provider=qq" in folders and "provider=www" in folders
    qq = [r.value for r in spark.read.text(os.path.join(out, "provider=qq")).collect()]
    assert qq == ["a@qq.com\t2"]


def test_sink_refuses_to_overwrite_its_input(spark, workdir):
    import pytest
    with pytest.raises(ValueError):
        write_text(spark.range(1), workdir, inputs=[os.path.join(workdir, "in")])


def test_launcher_runs_a_job_and_rejects_unparsable_lines(spark, workdir):
    tables = data_dir("sf0.001")
    out = os.path.join(workdir, "max")
    launcher.run_job(spark, "dept_max", [f"{tables}/measure_lines.parquet"], out)
    result = spark.read.text(out).collect()
    rejects = spark.read.text(os.path.join(out, "_rejects")).collect()
    assert result and rejects
    assert all(len(r.value.split("\t")) == 2 for r in result)


def test_integer_sort_output_files_are_in_total_order(spark, workdir):
    tables = data_dir("sf0.01")
    out = os.path.join(workdir, "sorted")
    pairs.run_integer_sort(spark, f"{tables}/pair_lines.parquet", out, partitions=4)
    values = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            values += [int(line.split()[0]) for line in fh.read().splitlines()]
    assert values == sorted(values) and len(values) > 1000


def test_jobs_accept_a_table_that_is_already_de_duplicated(spark, workdir):
    from recordkit.plans import landing as landing_plan
    tables = data_dir("odd")
    clean = os.path.join(workdir, "corpus_lines.parquet")
    landing_plan.run_landing_duplicate_removal(spark, f"{tables}/corpus_lines.parquet", clean)
    a = corpus.word_count_job(spark, workdir).collect()
    b = corpus.word_count_job(spark, tables).collect()
    assert sorted(a) == sorted(b)
    plan = plan_text(corpus.word_count_job(spark, workdir))
    assert plan.count("Exchange") == 1


def test_raw_text_files_read_as_a_landing_table(spark, workdir):
    from recordkit.sources import read_text_files
    folder = os.path.join(workdir, "raw")
    os.makedirs(folder)
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    with open(os.path.join(folder, "big file.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "small.txt"), "w", encoding="utf-8") as fh:
        fh.write("a b\n\nc\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r.offset, r.line) for r in df if r.path.endswith("big%20file.txt")
                 or r.path.endswith("big file.txt"))
    assert [line for _, line in big] == lines
    assert len({(r.path, r.offset) for r in df}) == len(df) == 3003


def test_ingest_files_matches_whole_paths(spark, workdir):
    from recordkit.sources import ingest_files
    for name in ["a.txt", "b.TXT", "c.txt.bak", "dtxt", "e f.txt"]:
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as fh:
            fh.write(name + "\n")
    got = sorted(os.path.basename(r.path).replace("%20", " ") for r in
                 ingest_files(spark, workdir).collect())
    assert got == ["a.txt", "dtxt", "e f.txt"]


def test_on_bad_modes(spark, workdir):
    import pytest
    tables = data_dir("sf0.001")
    src = f"{tables}/measure_lines.parquet"
    with pytest.raises(ValueError, match="unparsable line"):
        launcher.run_job(spark, "key_mean", [src], os.path.join(workdir, "fail"), on_bad="fail")
    assert not os.path.exists(os.path.join(workdir, "fail"))
    launcher.run_job(spark, "key_mean", [src], os.path.join(workdir, "drop"), on_bad="drop")
    assert not os.path.exists(os.path.join(workdir, "drop", "_rejects"))
    assert spark.read.text(os.path.join(workdir, "drop")).count() > 0


def test_launcher_lists_every_job(capsys):
    assert launcher.main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(launcher.JOBS)


def test_per_group_top_n_is_cut_before_the_shuffle(spark):
    plan = plan_text(corpus.top_words_per_file(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_quarantine_job_splits_clean_and_bad_lines(spark, workdir):
    tables = data_dir("odd")
    out = os.path.join(workdir, "scores")
    launcher.run_job(spark, "score_quarantine", [f"{tables}/score_lines.parquet"], out)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    distinct = read_table(spark, tables, "score_lines").dropDuplicates(["path", "offset"]).count()
    assert clean.count() + bad.count() == distinct
    assert bad.where("reason is null").count() == 0 and "reason" not in clean.columns


def test_domain_rule_job_routes_and_rejects(spark, workdir):
    tables = data_dir("odd")
    out = os.path.join(workdir, "domains")
    launcher.run_job(spark, "mail_count_by_domain", [f"{tables}/mail_lines.parquet"], out)
    routed = spark.read.text(out).count()
    rejects = spark.read.parquet(os.path.join(out, "_rejects"))
    assert routed > 0 and rejects.count() > 0
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {
        "at_count", "empty_side", "empty_provider"}


def test_top_clicks_file_lists_lines_in_ascending_order(spark, workdir):
    tables = data_dir("sf0.01")
    out = os.path.join(workdir, "top")
    result = launcher.run_job(spark, "top_clicks", [f"{tables}/measure_lines.parquet"], out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    expected = [r.line for r in sorted(result.collect(), key=lambda r: r["rank"])]
    assert lines == expected and len(lines) == 3


def test_total_sort_is_range_partitioned_not_single_partition(spark):
    lines = read_table(spark, data_dir("sf0.01"), "pair_lines")
    good = pairs.parse_sort_values(distinct_lines(lines)).where("value is not null")
    from recordkit.operators import ordering
    plan = plan_text(ordering.total_sort(good, ["value", "path", "offset"], 4))
    assert "rangepartitioning" in plan and "SinglePartition" not in plan
