"""Jobs over the prose corpus (``corpus_lines``).

Each public function taking ``(spark, tables_dir)`` reads the landing table
from a folder of Parquet tables and returns the job's result as a lazy
DataFrame; the ``run_*`` functions are the file-to-file versions that read a
landing table and write text output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions import text as tx
from recordkit.plans import sql_parts as sp
from recordkit.operators import ordering
from recordkit.operators import text as tops
from recordkit.sinks import check_output, write_text
from recordkit.sources import (
    delivered_lines, distinct_lines, ingest_files, read_landing, read_lines, read_table,
)

TABLE = "corpus_lines"

# Default file rule of the ingest job: the whole path must end in "txt".
DEFAULT_PATH_REGEX = "^.*txt$"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, TABLE)


# -- word counts -----------------------------------------------------------

def word_counts(lines: DataFrame) -> DataFrame:
    """Case-sensitive ``(word, count)`` over all tokens of distinct lines."""
    return tops.word_count(lines, "line")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every token of the corpus, case-sensitive."""
    return word_counts(_lines(spark, tables_dir))


def run_word_count(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write ``word TAB count`` lines for a landing table of corpus lines."""
    result = word_counts(distinct_lines(read_landing(spark, input_path)))
    write_text(result, output, ["word", "count"], inputs=[input_path])
    return result


def lowercase_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive word frequencies (tokens lower-cased per character)."""
    return tops.word_count(_lines(spark, tables_dir), "line", lowercase=True)


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: path, line offset, 1-based position, token."""
    return tops.tokenize(_lines(spark, tables_dir), "line", keep=["path", "offset"],
                         token_col="token", position_col="pos")


def word_bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of adjacent token pairs; pairs never cross lines."""
    return tops.bigram_count(_lines(spark, tables_dir), "line")


def sampled_lines(lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Keep each ``(path, offset)`` independently with probability ``fraction``.

    The decision is a hash of the line's position and the seed, so copies of a
    line share it, a re-run keeps the same lines, and a task recomputed after
    an executor loss picks exactly the same sample.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64("path", "offset", F.lit(seed)), F.lit(scale))
    return lines.where(h < F.lit(int(fraction * scale)))


def sampled_word_count(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                       seed: int = 17) -> DataFrame:
    """Word frequencies estimated from a uniform sample of lines.

    Sampling happens before de-duplication (both depend only on the line's
    position), so only the sample is shuffled.
    """
    sample = distinct_lines(sampled_lines(read_table(spark, tables_dir, TABLE)
                                          .select("path", "offset", "line"), fraction, seed))
    counts = tops.word_count(sample, "line")
    return counts.select("word", F.round(F.col("count") / F.lit(fraction))
                         .cast("bigint").alias("est_count"))


# -- per-document statistics ------------------------------------------------

def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased word: number of documents (file names) and occurrences."""
    lines = _lines(spark, tables_dir).withColumn("doc", tx.file_name("path"))
    toks = tops.tokenize(lines, "line", lowercase=True, keep=["doc"])
    per_doc = toks.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"),
                                       F.sum("n").alias("tokens"))


def top_words_per_file(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent case-sensitive tokens of each file."""
    toks = tops.tokenize(_lines(spark, tables_dir), "line", keep=["path"])
    counts = toks.groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    top = ordering.top_n_per_group(counts, ["path"], [F.desc("count"), F.asc("word")], n)
    return top.select("path", "rank", "word", "count")


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, bytes (with line feeds), longest line."""
    lines = _lines(spark, tables_dir)
    n_tok = F.size(tx.tokens("line"))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(n_tok == 0, 1)).alias("blank_lines"),
        F.sum(n_tok).cast("bigint").alias("tokens"),
        F.sum(tx.utf8_length("line") + 1).cast("bigint").alias("bytes"),
        F.max(F.char_length("line")).cast("int").alias("max_chars"))


# -- indexes ---------------------------------------------------------------

def inverted_index(lines: DataFrame) -> DataFrame:
    """Lower-cased word to sorted ``(doc, count)`` postings; doc is the file name."""
    return tops.inverted_index(lines.withColumn("doc", tx.file_name("path")), "line", "doc")


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index over the corpus files."""
    return inverted_index(_lines(spark, tables_dir))


def run_inverted_index(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write ``word TAB doc:count,doc:count...`` lines."""
    result = inverted_index(distinct_lines(read_landing(spark, input_path)))
    write_text(result, output, ["word", "postings"], inputs=[input_path])
    return result


def anagrams(lines: DataFrame) -> DataFrame:
    """Tokens grouped by their sorted code points, all occurrences listed."""
    return tops.anagram_groups(tops.tokenize(lines, "line"), "word")


def anagram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anagram groups over every token occurrence of the corpus."""
    return anagrams(_lines(spark, tables_dir))


def run_anagram(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write ``sorted_key TAB word,word,...`` lines."""
    result = anagrams(distinct_lines(read_landing(spark, input_path)))
    write_text(result, output, ["sorted_key", "words"], inputs=[input_path])
    return result


def anagram_largest_groups(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` anagram keys with the most distinct words.

    The group sizes are ranked first; only the ``n`` winning keys (a set of
    ``n`` rows, safe to broadcast) have their words collected.
    """
    # Only the set of distinct tokens matters, so copies of a line are harmless.
    words = (tops.tokenize(delivered_lines(spark, tables_dir, TABLE), "line").distinct()
             .withColumn("sorted_key", tx.sorted_code_points("word")))
    sizes = words.groupBy("sorted_key").agg(F.count(F.lit(1)).alias("n_words"))
    top = ordering.top_n(sizes, [F.desc("n_words"), F.asc("sorted_key")], n)
    return (words.join(F.broadcast(top), "sorted_key")
            .groupBy("rank", "sorted_key", "n_words")
            .agg(F.array_sort(F.collect_list("word")).alias("words"))
            .select("rank", "sorted_key", "n_words", "words"))


# -- sketches --------------------------------------------------------------

def approx_distinct_words(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the number of distinct case-sensitive tokens.

    With ``2**lg_k`` buckets (lg_k 16) the standard error is about 0.4%, so the
    estimate is within 2% with probability far above 0.95. Copies cannot
    change a distinct count, so no de-duplication shuffle is needed: each task
    folds its tokens into one small mergeable sketch.
    """
    lines = read_table(spark, tables_dir, TABLE).select("line")
    sketch = F.hll_sketch_agg("word", lg_k)
    return (tops.tokenize(lines, "line")
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("distinct_words")))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str,
                              share: float = 0.001) -> DataFrame:
    """Tokens holding at least ``share`` of all tokens, with their counts.

    Counts come from the partially aggregated word count, so they are exact
    (well within the allowed error); the total is a scalar subquery over the
    same counts.
    """
    counts = word_counts(_lines(spark, tables_dir))
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(share) * total)
            .select("word", F.col("count").alias("est_count")))


# -- file ingest -------------------------------------------------------------

def files_table(lines: DataFrame, path_regex: str = DEFAULT_PATH_REGEX) -> DataFrame:
    """One row per file whose whole path matches ``path_regex``.

    ``content`` is the file's distinct lines in offset order, each followed by
    a line feed; ``length`` its size in UTF-8 bytes; ``landed_at`` the
    earliest non-null landing time of its lines.
    """
    matching = lines.where(F.col("path").rlike(f"^(?:{path_regex})$"))
    per_file = matching.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("offset", "line"))).alias("_lines"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"))
    content = F.concat(F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"),
                       F.lit("\n"))
    return per_file.select(
        "path", content.alias("content"), "line_count", "landed_at"
    ).select("path", F.octet_length("content").cast("bigint").alias("length"),
             "line_count", "landed_at", "content")


def text_file_ingest_job(spark: SparkSession, tables_dir: str,
                         path_regex: str = DEFAULT_PATH_REGEX) -> DataFrame:
    """Files of the corpus landing table whose path matches the pattern."""
    return files_table(_lines(spark, tables_dir), path_regex)


def run_ingest_files(spark: SparkSession, folder: str, output: str,
                     path_regex: str = DEFAULT_PATH_REGEX) -> DataFrame:
    """Load the files under ``folder`` whose whole path matches into a Parquet table."""
    check_output(output, [folder])
    result = ingest_files(spark, folder, path_regex)
    result.write.mode("overwrite").parquet(output)
    return result


def run_text_file_ingest(spark: SparkSession, input_path: str, output: str,
                         path_regex: str = DEFAULT_PATH_REGEX) -> DataFrame:
    """Write the files table as Parquet; a rerun replaces it."""
    result = files_table(distinct_lines(read_landing(spark, input_path)), path_regex)
    result.write.mode("overwrite").parquet(output)
    return result


# White space and punctuation of any script; symbols, digits and accents are kept.
UNIMPORTANT = r"[\p{IsWhite_Space}\p{P}]+"


def near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines that equal a different line apart from case, punctuation and spacing.

    Equal lines are counted first, so a line printed very often is one row when
    its group is formed.
    """
    rows = lines.select("path", "offset", "line", F.regexp_replace(
        tx.lower_code_points("line"), UNIMPORTANT, "").alias("form")).where("form <> ''")
    texts = rows.groupBy("form", "line").agg(F.count("*").alias("n"),
                                             F.min(F.struct("path", "offset")).alias("first"))
    groups = texts.groupBy("form").agg(
        F.min("first").alias("first"), F.sum("n").alias("group_lines"),
        F.count("*").alias("group_texts")).where("group_texts > 1")
    return rows.join(groups, "form").select(
        "path", "offset", "line", F.col("first.path").alias("first_path"),
        F.col("first.offset").alias("first_offset"), "group_lines", "group_texts")


def corpus_near_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate lines among the corpus and its reprints."""
    both = [read_lines(spark, tables_dir, t).select("path", "offset", "line")
            for t in (TABLE, "reprint_lines")]
    return near_duplicate_lines(both[0].unionByName(both[1]).distinct())


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

_LINES = f"with l as ({sp.distinct_lines('corpus_lines')})"

WORD_COUNTS_SQL = f"""{_LINES}
select word, count(*) as count from (select unnest({sp.TOKENS}) as word from l) group by word"""

LOWERCASE_WORD_COUNTS_SQL = f"""{_LINES}
select word, count(*) as count
from (select unnest({sp.TOKENS.replace('(line,', '(lower(line),')}) as word from l) group by word"""

TOKEN_STREAM_SQL = f"""{_LINES}, t as (select path, "offset", {sp.TOKENS} as toks from l)
select path, "offset", cast(unnest(generate_series(1, len(toks))) as integer) as pos,
       unnest(toks) as token
from t"""

BIGRAM_COUNTS_SQL = f"""{_LINES}, t as (select {sp.TOKENS} as toks from l),
i as (select toks, unnest(generate_series(1, len(toks) - 1)) as i from t where len(toks) > 1)
select toks[i] as first, toks[i + 1] as second, count(*) as count from i group by 1, 2"""

DOCUMENT_FREQUENCY_SQL = f"""{_LINES},
t as (select {sp.file_name()} as doc, unnest({sp.TOKENS.replace('(line,', '(lower(line),')}) as word
      from l)
select word, count(distinct doc) as docs, count(*) as tokens from t group by word"""

TOP_WORDS_PER_FILE_SQL = f"""{_LINES},
c as (select path, word, count(*) as count
      from (select path, unnest({sp.TOKENS}) as word from l) group by path, word),
r as (select *, cast(row_number() over (partition by path order by count desc, word) as integer)
                as rank from c)
select path, rank, word, count from r where rank <= 3"""

CORPUS_FILE_STATS_SQL = f"""{_LINES}
select path, count(*) as lines, count(*) filter (where len({sp.TOKENS}) = 0) as blank_lines,
       sum(len({sp.TOKENS})) as tokens, sum(strlen(line) + 1) as bytes,
       cast(max(length(line)) as integer) as max_chars
from l group by path"""

INVERTED_INDEX_SQL = f"""{_LINES},
t as (select {sp.file_name()} as doc, unnest({sp.TOKENS.replace('(line,', '(lower(line),')}) as word
      from l),
c as (select word, doc, count(*) as count from t group by word, doc)
select word, list(struct_pack(doc := doc, count := count) order by doc) as postings
from c group by word"""

ANAGRAM_GROUPS_SQL = f"""{_LINES}, t as (select unnest({sp.TOKENS}) as word from l)
select array_to_string(list_sort(string_split(word, '')), '') as sorted_key,
       list(word order by word) as words
from t group by 1"""

LARGEST_ANAGRAM_GROUPS_SQL = f"""{_LINES},
t as (select distinct unnest({sp.TOKENS}) as word from l),
k as (select array_to_string(list_sort(string_split(word, '')), '') as sorted_key, word from t),
g as (select sorted_key, count(*) as n_words, list(word order by word) as words
      from k group by sorted_key)
select cast(row_number() over (order by n_words desc, sorted_key) as integer) as rank,
       sorted_key, n_words, words
from g order by n_words desc, sorted_key limit 10"""

HEAVY_HITTER_WORDS_SQL = f"""{_LINES},
c as (select word, count(*) as count from (select unnest({sp.TOKENS}) as word from l) group by word)
select word, count as est_count from c where count >= 0.001 * (select sum(count) from c)"""

INGESTED_FILES_SQL = f"""{_LINES}
select path, cast(strlen(string_agg(line || chr(10), '' order by "offset")) as bigint) as length,
       count(*) as line_count, min(landed_at) as landed_at,
       string_agg(line || chr(10), '' order by "offset") as content
from l where regexp_full_match(path, '^.*txt$') group by path"""
