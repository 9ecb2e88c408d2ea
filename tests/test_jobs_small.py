"""Each job on small hand-built landing rows, including malformed and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from landing_rows import landing
from recordkit.operators import aggregates as agg
from recordkit.plans import citations, corpus, mail, measures, pairs, people, salary
from recordkit.plans import weather
from recordkit.sources import distinct_lines


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# -- the temperature job: parsing, the mean and both together ---------------------------------

LINE_1 = "1985 07 31 02   200    94 10137   220    26     1     0 -9999"
LINE_2 = "1985 07 31 11   100    56 -9999    50     5 -9999     0 -9999"


def test_temperature_parse_reads_characters_15_to_19(spark):
    df = weather.parse_readings(landing(spark, {"/w/30yr_03103.dat": [LINE_1]}))
    assert rows(df, "station", "temperature") == [("03103", 200)]


def test_temperature_mean_of_two_values(spark):
    df = spark.createDataFrame([("weatherStationId", 200), ("weatherStationId", 100)],
                               "station string, temperature int")
    out = agg.truncated_mean(df, "station", "temperature", -9999, "mean_temp")
    assert rows(out, "station", "mean_temp") == [("weatherStationId", 150)]


def test_temperature_end_to_end(spark):
    lines = landing(spark, {"/w/30yr_03103.dat": [LINE_1, LINE_2]})
    out = weather.station_means(weather.parse_readings(lines))
    assert rows(out, "station", "mean_temp", "n") == [("03103", 150, 2)]


def test_temperature_truncates_toward_zero_and_skips_missing(spark):
    lines = [f"2020 01 01 0{i}{v:>6}" + "     0" * 7 for i, v in enumerate([-3, -4, -9999])]
    lines += ["2020 01 01 05   1", "", "2020 01 01 06    1x"]
    out = weather.station_means(weather.parse_readings(
        distinct_lines(landing(spark, {"/w/30yr_03103.dat": lines}, repeat=2))))
    assert rows(out, "station", "mean_temp", "n") == [("03103", -3, 2)]


# -- corpus -----------------------------------------------------------------------------------

def test_word_count_is_case_sensitive_and_keeps_punctuation(spark):
    lines = landing(spark, {"/c/a.txt": ["a b a", "A b,", "", "  \t "]}, repeat=2)
    out = corpus.word_counts(distinct_lines(lines))
    assert rows(out, "word", "count") == [("A", 1), ("a", 2), ("b", 1), ("b,", 1)]


def test_tokens_split_only_on_ascii_whitespace(spark):
    # a no-break space, a form feed and a character above U+FFFF
    lines = landing(spark, {"/c/a.txt": ["x y\fz\r", "\U0001d518\tq"]})
    out = corpus.word_counts(lines)
    assert rows(out, "word", "count") == [("q", 1), ("x y", 1), ("z", 1),
                                          ("\U0001d518", 1)]


def test_inverted_index_keeps_colons_and_uses_file_names(spark):
    lines = landing(spark, {"/x/f1": ["Hi hi a:b"], "/y/f2": ["hi"]})
    out = {r.word: [tuple(p) for p in r.postings] for r in corpus.inverted_index(lines).collect()}
    assert out == {"hi": [("f1", 2), ("f2", 1)], "a:b": [("f1", 1)]}


def test_lower_casing_is_per_code_point(spark):
    lines = landing(spark, {"/c/a.txt": ["İX ΟΔΟΣ"]})
    from recordkit.operators import text as tops
    out = tops.word_count(lines, lowercase=True)
    assert rows(out, "word") == [("ix",), ("οδοσ",)]


def test_anagram_groups_sort_code_points_and_keep_repeats(spark):
    lines = landing(spark, {"/c/a.txt": ["tea", "eat", "eat", "Tea", "\U0001f600a"]})
    out = {r.sorted_key: list(r.words) for r in corpus.anagrams(lines).collect()}
    assert out == {"aet": ["eat", "eat", "tea"], "Tae": ["Tea"],
                   "a\U0001f600": ["\U0001f600a"]}


def test_files_table_whole_path_match(spark):
    lines = landing(spark, {"/c/a.txt": ["one", "two"], "/c/b.TXT": ["x"],
                            "/c/c.txt.bak": ["y"], "/c/dtxt": ["z"]})
    out = {r.path: (r.content, r.length, r.line_count)
           for r in corpus.files_table(lines).collect()}
    assert out == {"/c/a.txt": ("one\ntwo\n", 8, 2), "/c/dtxt": ("z\n", 2, 1)}


# -- key/value measures ------------------------------------------------------------------------

def test_mean_is_true_mean_for_any_sign(spark):
    lines = landing(spark, {"/m/m-1.txt": ["x 1", "x 2", "y -4", "z n/a", "w", "v 1.2E+02"]})
    out = measures.key_mean(measures.parse_pairs(lines, measures.numbers.parse_double))
    assert rows(out, "key", "mean", "n") == [("v", 120.0, 1), ("x", 1.5, 2), ("y", -4.0, 1)]


def test_dept_max_floor(spark):
    lines = landing(spark, {"/m/m-1.txt": ["d1 5", "d1 9", "d2 -3", "d3 1.5", " d4 7"]})
    parsed = measures.parse_pairs(lines)
    # " d4 7" has an empty first field, so its value field is "d4" and it is rejected
    assert rows(measures.dept_max(parsed), "dept", "max_value") == [("d1", 9), ("d2", 0)]
    assert rows(measures.dept_max(parsed, None), "dept", "max_value") == [
        ("d1", 9), ("d2", -3)]
    assert rows(parsed.where(~F.col("ok")), "line") == [(" d4 7",), ("d3 1.5",)]


def test_top_clicks_collapse_and_keep_ties(spark):
    lines = landing(spark, {"/m/m-1.txt": ["a 5", "b 9", "c 9", "d 7", "e 1", "f x"]})
    parsed = measures.parse_pairs(lines, measures.numbers.parse_int).where("ok")
    clicks = parsed.select("path", "offset", "line", F.col("value").alias("clicks"))
    assert rows(measures.top_clicks(clicks), "rank", "line") == [
        (1, "a 5"), (2, "d 7"), (3, "c 9")]


# -- sorting --------------------------------------------------------------------------------------

def test_integer_sort_ranks_and_rejects(spark):
    lines = landing(spark, {"/p/s.txt": ["10", "-1", "007", "10", "x", " 7", "99999999999"]})
    out = pairs.integer_sort(lines, partitions=3)
    assert rows(out, "rank", "value", "line") == [
        (1, -1, "-1"), (2, 7, "007"), (3, 10, "10"), (4, 10, "10")]


def test_secondary_sort_defaults_missing_second_to_zero(spark):
    lines = landing(spark, {"/p/s.txt": ["1 10", "2 5", "1 9", "1", "", "1 x", "3 4 5"]})
    out = pairs.secondary_sort(lines, partitions=2)
    assert rows(out, "first", "pos", "second") == [
        (1, 1, 0), (1, 2, 9), (1, 3, 10), (2, 1, 5), (3, 1, 4)]


def test_secondary_sort_keeps_each_key_in_one_partition(spark):
    lines = landing(spark, {"/p/s.txt": [f"{i % 5} {i}" for i in range(200)]})
    out = pairs.secondary_sort(lines, partitions=4).withColumn("pid", F.spark_partition_id())
    per_key = out.groupBy("first").agg(F.countDistinct("pid").alias("parts")).collect()
    assert all(r.parts == 1 for r in per_key)


# -- records with fields -------------------------------------------------------------------------

def test_salary_envelope(spark):
    lines = landing(spark, {"/s/Salary-1.txt": ["c 3-5y 15-30k", "d 3-5y 10k-20k",
                                                "e 3-5y none", "f 3-5y"]})
    out = salary.salary_ranges(salary.parse_salary(lines))
    assert rows(out, "experience", "range_text") == [("3-5y", "10-30k")]


def test_citation_inversion_cuts_at_first_comma(spark):
    lines = landing(spark, {"/c/cites-1.txt": ["2,9", "1,9", "1,9", "3,8,7", "5"]})
    out = {r.cited: list(r.citers) for r in citations.invert_citations(lines).collect()}
    assert out == {"9": ["1", "1", "2"], "8,7": ["3"], "": ["5"]}


def test_first_dot_provider_rule(spark):
    lines = landing(spark, {"/m/a.txt": ["a@qq.com", "a@qq.com", "j.d@qq.com", "a@host",
                                         "www.x.com", "a@.com"]})
    assert rows(mail.provider_counts(lines), "provider", "address", "count") == [
        ("", "a@.com", 1), ("qq", "a@qq.com", 2), ("www", "www.x.com", 1)]


def test_top_search_ties_go_to_smallest_name(spark):
    lines = landing(spark, {"/s/S.txt": ["bo male 7", "al male 7", "cy female 5", "dd male"]})
    out = people.top_search(people.parse_searches(lines).where("ok"))
    assert rows(out, "gender", "name", "max_index") == [("female", "cy", 5), ("male", "al", 7)]


def test_banded_top_scorer(spark):
    sep = "<tab>"
    lines = landing(spark, {"/s/Score-1.txt": [
        sep.join(["a", "20", "male", "70"]), sep.join(["b", "21", "male", "60"]),
        sep.join(["c", "50", "male", "80"]), sep.join(["d", "51", "male", "10"]),
        "bad" + sep + "1", sep.join(["e", "n/a", "male", "99"]),
        sep.join(["f", "22", "male", "1"]) + sep]})
    out = people.banded_top_scorer(lines)
    assert rows(out, "band", "name") == [(0, "a"), (1, "c"), (2, "d")]
    reasons = {r.line: r.reason for r in people.parse_scores(lines).collect()}
    assert reasons["bad<tab>1"] == "field_count" and reasons["e<tab>n/a<tab>male<tab>99"] == "age"


def test_account_unpivot_keeps_text_values(spark):
    lines = landing(spark, {"/a/accounts-1.txt": ["u x 1 2 3 extra", "v x 1", "w y 1.2万 0 0"]})
    out = rows(people.account_metrics(lines), "metric", "name", "value")
    assert ("follower", "u", "1") in out and ("follower", "w", "1.2万") in out
    assert not [r for r in out if r[1] == "v"]


# -- joins ----------------------------------------------------------------------------------------

STATIONS = ["s1 Alpha N", "s2 Beta S", "s2 Gamma E", "s3 Idle W", "bad row"]
READINGS = ["s1 t1 10", "s9 t2 20", "s9 t3 30", "s2 t4 40", "short"]
