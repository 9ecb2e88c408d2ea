"""Alerts for stations from which nothing lands any more.

The clock is the latest landing time of any line of any station, so a station's
silence shows as soon as others go on: no line of its own is needed. Between runs the
job keeps when each station was last heard and where the clock stood. Each alert is
written once when the silence has lasted too long, and once more when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.functions import text as tx
from recordkit.plans.weather import STATION
from recordkit.streaming.jobs import landing_stream, run_available
from recordkit.streaming.tables import BatchLog

# Folders below the source folder in which the two feeds land.
WEATHER, READINGS = "weather_lines", "reading_lines"
DAYS = 7
_HEARD = "station string, last_heard timestamp"
_ALERTS = "station string, last_heard timestamp, resumed_at timestamp"


def hearings(weather: DataFrame, readings: DataFrame) -> DataFrame:
    """``station, landed_at`` of all lines; without a station where a line names none.

    Any line of a weather file comes from the station in the file's name. A reading
    names its station in the first of exactly three fields.
    """
    fields = tx.split_fields("line")
    return weather.select(
        F.substring(tx.file_name("path"), STATION.start, STATION.length).alias("station"), "landed_at").unionAll(
        readings.select(F.when(F.size(fields) == 3, tx.field(fields, 1)).alias("station"), "landed_at")).where(
        F.col("landed_at").isNotNull()).withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def update_silent_stations(spark: SparkSession, source_dir: str, state_dir: str, days: int = DAYS) -> None:
    """Raise and end alerts for what has landed since the last run.

    Lines count in the order in which they landed; copies that are delivered again
    are no news. A batch that is run again replaces its own rows.
    """
    root, limit = state_dir.rstrip("/"), F.make_dt_interval(F.lit(days))
    heard_log, clock_log, alerts = (BatchLog(f"{root}/{x}") for x in ("heard", "clock", "alerts"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        times = batch.groupBy("station", "landed_at").agg(F.count(F.lit(1)).alias("n")).drop("n")
        before = heard_log.before(spark, batch_id, _HEARD).groupBy("station").agg(
            F.max("last_heard").alias("last_heard"))
        old = clock_log.before(spark, batch_id, "clock timestamp").agg(F.max("clock")).first()[0]
        new = times.agg(F.max("landed_at")).first()[0]
        clock = max((x for x in (old, new) if x is not None), default=None)
        clock_log.write(spark.createDataFrame([(clock,)], "clock timestamp"), batch_id)

        own = times.where("station is not null").join(before, "station", "left").where(
            "last_heard is null or landed_at > last_heard")
        previous = F.lag("landed_at").over(Window.partitionBy("station").orderBy("landed_at"))
        steps = own.withColumn("last_heard", F.coalesce(previous, "last_heard"))
        ended = steps.where(F.col("landed_at") > F.col("last_heard") + limit).select(
            "station", "last_heard", F.col("landed_at").alias("resumed_at"))
        latest = own.groupBy("station").agg(F.max("landed_at").alias("last_heard"))
        heard_log.write(latest, batch_id)

        # Silences that the clock has outrun just now: of stations heard in this batch, and of all others.
        overdue = F.col("last_heard") + limit
        quiet = before.join(latest, "station", "left_anti")
        if old is not None:
            quiet = quiet.where(overdue >= F.lit(old))
        begun = latest.unionByName(quiet).where(overdue < F.lit(clock)).withColumn(
            "resumed_at", F.lit(None).cast("timestamp"))
        alerts.write(ended.unionByName(begun), batch_id)

    source = source_dir.rstrip("/")
    run_available(hearings(landing_stream(spark, f"{source}/{WEATHER}"), landing_stream(spark, f"{source}/{READINGS}")),
                  state_dir, on_batch, output_mode="append")


def silent_stations_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """All silences so far: ``station, last_heard`` and ``resumed_at``, NULL while they last."""
    return BatchLog(f"{state_dir.rstrip('/')}/alerts").latest(
        spark, ["station", "last_heard"], ["resumed_at"], _ALERTS)


def run_silent_stations(spark: SparkSession, input_path: str, output: str, days: int = DAYS) -> DataFrame:
    """Update the alerts in ``output`` from the feeds that land below ``input_path``."""
    update_silent_stations(spark, input_path, output, int(days))
    return silent_stations_table(spark, output)
