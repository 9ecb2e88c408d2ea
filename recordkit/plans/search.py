"""Ranked search over the prose corpus.

Documents and words are those of the inverted index: a document is a file name, and
words are compared in lower case. A word counts for more the fewer documents have it,
and repeating it in a document counts for less each time and in longer documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.functions import text as tx
from recordkit.operators import ordering
from recordkit.operators import text as tops
from recordkit.plans import sql_parts as sp
from recordkit.session import shared_dir
from recordkit.sources import read_lines

TABLE = "corpus_lines"
QUERIES = ("café naïve", "数据 天气", "straße jalapeño")
BEST = 10
# How fast repeats stop counting, and how much a document's length matters (0 to 1).
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def word_counts_per_document(lines: DataFrame, words: DataFrame) -> DataFrame:
    """``doc, word, n`` for the given ``words``; one more row, without a word, counts all others.

    The counts are formed before anything is shuffled, so a very long document or a
    very frequent word costs one row per task.
    """
    tokens = tops.tokenize(lines.withColumn("doc", tx.file_name("path")), "line", lowercase=True, keep=["doc"])
    known = words.select(F.col("word").alias("known")).distinct()
    return tokens.join(known, tokens["word"] == known["known"], "left").groupBy(
        "doc", F.col("known").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def ranked_search(lines: DataFrame, queries: Sequence[str] = QUERIES, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every query: ``query, rank, doc, score``.

    A word written twice in a query counts twice. Documents without any of the words
    are no results, and of equally good ones the first by name comes first.
    """
    spark = lines.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    terms = tops.tokenize(asked, "query", lowercase=True, keep=["query"]).groupBy("query", "word").agg(
        F.count(F.lit(1)).alias("times"))
    shared_dir(spark)  # names the folder for checkpoints
    counts = word_counts_per_document(lines, terms).withColumn(
        "len", F.sum("n").over(Window.partitionBy("doc"))).checkpoint()
    sizes = counts.groupBy("doc").agg(F.first("len").alias("len")).agg(
        F.count(F.lit(1)).alias("docs"), F.avg("len").alias("mean_len")).first()
    n, mean = F.lit(sizes["docs"]), F.lit(sizes["mean_len"])

    found = counts.where("word is not null")
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("df")).withColumn(
        "rarity", F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)))
    weight = SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("len") / mean
    parts = found.join(terms.join(rarity, "word"), "word").select(
        "query", "doc", (F.col("times") * F.col("rarity") * (SATURATION + 1) * F.col("n")
                         / (F.col("n") + weight)).alias("part"))
    # Adding in a fixed order keeps equal scores equal.
    scores = parts.groupBy("query", "doc").agg(F.aggregate(
        F.array_sort(F.collect_list("part")), F.lit(0.0), lambda total, x: total + x).alias("score"))
    return ordering.top_n_per_group(scores, ["query"], [F.desc("score"), F.asc("doc")], best).select(
        "query", F.col("rank").cast("int").alias("rank"), "doc", "score")


def corpus_search_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best corpus files for each of the default queries."""
    return ranked_search(read_lines(spark, tables_dir, TABLE))


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

SEARCH_RANKING_SQL = f"""with l as ({sp.distinct_lines('corpus_lines')}),
t as (select {sp.file_name()} as doc, unnest({sp.TOKENS.replace('(line,', '(lower(line),')}) as word from l),
d as (select doc, count(*) as len from t group by doc),
n as (select count(*) as docs, avg(len) as mean_len from d),
q as (select query, unnest(string_split(lower(query), ' ')) as word
      from (values ('café naïve'), ('数据 天气'), ('straße jalapeño')) as v(query)),
c as (select word, doc, count(*) as tf from t where word in (select word from q) group by word, doc),
f as (select word, count(*) as df from c group by word),
s as (select query, doc, sum(ln(1 + (docs - df + 0.5) / (df + 0.5)) * 2.2 * tf
                             / (tf + 0.3 + 0.9 * len / mean_len)) as score
      from q join c using (word) join f using (word) join d using (doc) cross join n group by query, doc),
r as (select *, row_number() over (partition by query order by round(score, 10) desc, doc) as rank from s)
select query, cast(rank as integer) as rank, doc, score from r where rank <= 10"""
