"""Incremental jobs over landing files, built on Structured Streaming.

Every job reads the Parquet landing files that appear in a source folder,
keeps its state (seen line positions, running aggregates) in the streaming
checkpoint under ``state_dir``, and writes each micro-batch's changes to a
:class:`~recordkit.streaming.tables.BatchLog`. Runs use the *available now*
trigger: a run processes every file that has landed since the previous run
and stops, so stopping and restarting any number of times neither loses nor
repeats a line.

State is kept in RocksDB, which spills to local disk and snapshots to the
checkpoint folder, so it is not bounded by executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators import text as tops
from recordkit.plans import corpus, mail, weather
from recordkit.plans.stations import directory_lines
from recordkit.session import shared_dir
from recordkit.sources import LANDING_SCHEMA
from recordkit.streaming.tables import BatchLog

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream of landing rows from the Parquet files arriving in ``source_dir``."""
    return spark.readStream.schema(LANDING_SCHEMA).parquet(source_dir)


def new_lines(stream: DataFrame) -> DataFrame:
    """The stream with re-delivered copies removed, however late they come.

    Every line position stays in the state, in RocksDB on disk: about 50 bytes a
    line. A watermark would keep the state small, but would lose lines that are
    delivered for the first time after it, and count copies after it again.
    """
    return stream.dropDuplicates(["path", "offset"])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a state store is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_available(stream: DataFrame, state_dir: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "update", name: str | None = None) -> None:
    """Process every file available now through ``on_batch`` and stop."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
              .foreachBatch(on_batch).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def _log(state_dir: str, name: str) -> BatchLog:
    return BatchLog(f"{state_dir.rstrip('/')}/{name}")


# -- address counts per provider ---------------------------------------------------------

def update_provider_counts(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Fold newly landed mail lines into the per-address counts."""
    use_rocksdb_state(spark)
    lines = new_lines(landing_stream(spark, source_dir))
    counts = mail.provider_counts(lines)
    log = _log(state_dir, "counts")
    run_available(counts, state_dir, lambda df, bid: log.write(df, bid))


def provider_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``(provider, address, count)`` rows."""
    return _log(state_dir, "counts").latest(
        spark, ["address"], ["provider", "count"],
        "provider string, address string, count bigint").select("provider", "address", "count")


# -- running station means ---------------------------------------------------------------

def update_station_means(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Fold newly landed weather lines into per-station sums and counts."""
    use_rocksdb_state(spark)
    lines = new_lines(landing_stream(spark, source_dir))
    r = weather.parse_readings(lines).where(weather.valid("temperature"))
    sums = r.groupBy("station").agg(F.sum(F.col("temperature").cast("bigint")).alias("total"),
                                    F.count(F.lit(1)).alias("n"))
    log = _log(state_dir, "sums")
    run_available(sums, state_dir, lambda df, bid: log.write(df, bid))


def station_means_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``(station, mean_temp, n)`` with the mean truncated toward zero."""
    sums = _log(state_dir, "sums").latest(spark, ["station"], ["total", "n"],
                                          "station string, total bigint, n bigint")
    return sums.select("station", F.call_function("div", F.col("total"), F.col("n"))
                       .cast("int").alias("mean_temp"), "n")


# -- latest reading per station -----------------------------------------------------------

def update_current_conditions(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Keep each station's latest temperature, whatever order readings land in.

    The latest hour wins, then the last line by position; copies change nothing.
    """
    use_rocksdb_state(spark)
    rows = weather.timed_temperatures(landing_stream(spark, source_dir))
    best = rows.groupBy("station").agg(F.max(F.struct("hour", "path", "offset", "temp")).alias("b"))
    log = _log(state_dir, "current")
    run_available(best.select("station", "b.*"), state_dir, lambda df, bid: log.write(df, bid))


def current_conditions_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``(station, hour, temp, path, offset)`` rows."""
    return _log(state_dir, "current").latest(
        spark, ["station"], ["hour", "temp", "path", "offset"],
        "station string, hour timestamp, temp int, path string, offset bigint")


# -- word counts per landing hour -----------------------------------------------------------

def update_hourly_word_counts(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Count tokens per landing hour as lines land.

    A line counts for its landing hour however late it arrives, so no hour is
    ever closed. Lines without a landing time are ignored.
    """
    use_rocksdb_state(spark)
    lines = new_lines(landing_stream(spark, source_dir)).where(
        F.col("landed_at").isNotNull()).withColumn("landed", F.col("landed_at").cast("timestamp"))
    toks = tops.tokenize(lines, "line", keep=["landed"])
    counts = toks.groupBy(F.window("landed", "1 hour"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    out = counts.select(F.col("window.start").alias("hour"), "word", "count")
    log = _log(state_dir, "hourly")
    run_available(out, state_dir, lambda df, bid: log.write(df, bid))


def hourly_word_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``(hour, word, count)`` rows."""
    return _log(state_dir, "hourly").latest(spark, ["hour", "word"], ["count"],
                                            "hour timestamp, word string, count bigint")


# -- running word totals ------------------------------------------------------------------------

def update_word_totals(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Merge the counts of newly landed corpus lines into the running totals.

    The de-duplication state is the record of all counted line positions
    (see :func:`new_lines`); the aggregation state holds each word's total and
    latest landing time. Each
    micro-batch writes the new totals of the words it touched.
    """
    use_rocksdb_state(spark)
    lines = new_lines(landing_stream(spark, source_dir))
    toks = tops.tokenize(lines, "line", keep=["landed_at"])
    totals = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                      F.max("landed_at").alias("last_landed_at"))
    log = _log(state_dir, "totals")
    run_available(totals, state_dir, lambda df, bid: log.write(df, bid))


def word_totals_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``(word, count, last_landed_at)`` rows."""
    return _log(state_dir, "totals").latest(
        spark, ["word"], ["count", "last_landed_at"],
        "word string, count bigint, last_landed_at timestamp_ntz")


# -- incremental file ingest ----------------------------------------------------------------------

_FILES_SCHEMA = ("path string, length bigint, line_count bigint, landed_at timestamp_ntz, "
                 "content string")


def ingest_new_files(spark: SparkSession, source_dir: str, state_dir: str,
                     path_regex: str = corpus.DEFAULT_PATH_REGEX) -> None:
    """Add newly visible files to the files table and bring grown ones up to date.

    The progress record holds the delivered lines of every batch. A batch
    rebuilds just the files that it has lines of, from all of their lines so
    far, and writes them under its own batch id, so a replayed batch replaces
    its own output. The newest row of a path is the valid one.
    """
    shared_dir(spark)
    table, progress = _log(state_dir, "files"), _log(state_dir, "progress")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        progress.write(batch, batch_id)
        lines = progress.read(spark).where(F.col("batch_id") <= batch_id)
        touched = lines.where(F.col("batch_id") == batch_id).select("path").distinct()
        own = lines.join(touched, "path", "left_semi").drop("batch_id").dropDuplicates(
            ["path", "offset"])
        table.write(corpus.files_table(own, path_regex), batch_id)

    run_available(landing_stream(spark, source_dir), state_dir, on_batch, "append")


def ingested_files_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every ingested file as it is now, one row per path."""
    return _log(state_dir, "files").latest(
        spark, ["path"], ["length", "line_count", "landed_at", "content"], _FILES_SCHEMA)


# -- station directory upsert ---------------------------------------------------------------------

_DIRECTORY_SCHEMA = ("station_id string, name string, region string, path string, "
                     "offset bigint, landed_at timestamp_ntz")


def directory_winner_order():
    """Latest landing time first (NULL oldest), then greatest path, then offset."""
    return F.struct(F.col("landed_at").isNotNull(), F.col("landed_at"), F.col("path"),
                    F.col("offset"))


def usable_directory_lines(lines: DataFrame) -> DataFrame:
    """Three-field directory lines whose id is exactly five ASCII digits."""
    return directory_lines(lines).where(F.col("station_id").rlike(r"^[0-9]{5}\z"))


def merge_directory(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert directory lines into the current directory, one row per id."""
    cols = ["name", "region", "path", "offset", "landed_at"]
    both = current.select("station_id", *cols).unionByName(lines.select("station_id", *cols))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), directory_winner_order()).alias("_b")
    return both.groupBy("station_id").agg(best).select(
        "station_id", *[F.col(f"_b.{c}").alias(c) for c in cols])


def upsert_directory(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Merge newly landed directory lines into the persistent directory table.

    The directory has one row per station id and a bounded size, so each
    micro-batch writes a complete new snapshot under its batch id; unusable
    lines go to the quarantine log. Merging the same lines again picks the
    same winners, so a rerun changes nothing.
    """
    shared_dir(spark)
    snapshots, quarantine = _log(state_dir, "directory"), _log(state_dir, "quarantine")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["path", "offset"])
        good = usable_directory_lines(lines.select("path", "offset", "line", "landed_at"))
        with_time = good.join(lines.select("path", "offset", "landed_at"), ["path", "offset"])
        earlier = snapshots.before(spark, batch_id, _DIRECTORY_SCHEMA)
        last_id = earlier.agg(F.max("batch_id")).first()[0]
        current = earlier.where(F.col("batch_id") == F.lit(last_id)).drop("batch_id")
        merged = merge_directory(current, with_time).checkpoint(eager=True)
        snapshots.write(merged, batch_id)
        bad = lines.join(good.select("path", "offset"), ["path", "offset"], "left_anti")
        quarantine.write(bad.select("path", "offset", "line", "landed_at"), batch_id)

    run_available(landing_stream(spark, source_dir), state_dir, on_batch, "append")


def directory_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest directory snapshot: ``station_id, name, region, path, offset``."""
    snaps = _log(state_dir, "directory").read(spark, _DIRECTORY_SCHEMA)
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == F.lit(last)).select(
        "station_id", "name", "region", "path", "offset")


# -- one call per scheduled run ----------------------------------------------------------------

def _runner(update, table):
    def run(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
        update(spark, source_dir, state_dir)
        return table(spark, state_dir)
    run.__doc__ = (f"Process the files landed since the last run ({update.__name__}) "
                   f"and return the current table ({table.__name__}).")
    return run


run_provider_counts = _runner(update_provider_counts, provider_counts_table)
run_station_means = _runner(update_station_means, station_means_table)
run_current_conditions = _runner(update_current_conditions, current_conditions_table)
run_hourly_word_counts = _runner(update_hourly_word_counts, hourly_word_counts_table)
run_word_totals = _runner(update_word_totals, word_totals_table)
run_file_ingest = _runner(ingest_new_files, ingested_files_table)
run_directory_upsert = _runner(upsert_directory, directory_table)

