"""Jobs over fixed-width hourly station readings (``weather_lines``).

Line layout (1-based characters): year 1-4, month 6-7, day 9-10, hour 12-13,
then eight right-aligned six-character integers starting at 14: air
temperature (15-19 once trimmed), dew point (21-25), pressure, wind direction,
wind speed, sky cover and two precipitation totals. ``-9999`` marks a missing
value. The station id is characters 6-10 of the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordkit.functions import numbers, text as tx
from recordkit.plans import sql_parts as sp
from recordkit.operators import aggregates as agg
from recordkit.sinks import check_output, write_with_rejects
from recordkit.sources import Slice, delivered_lines, distinct_lines, read_landing, read_lines
from recordkit.sources.text import slice_col

TABLE = "weather_lines"
MISSING = -9999

# Fixed-width fields: (name, first character, length), 1-based.
YEAR = Slice("year", 1, 4)
MONTH = Slice("month", 6, 2)
DAY = Slice("day", 9, 2)
HOUR = Slice("hour", 12, 2)
TEMPERATURE = Slice("temperature", 15, 5)
DEW_POINT = Slice("dew_point", 21, 5)
STATION = Slice("station", 6, 5)


def _int_slice(s: Slice) -> Column:
    return numbers.parse_int(slice_col(F.col("line"), s))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Add station, year, month, day, hour, temperature and dew point.

    Each numeric field is NULL when the line is too short for its slice or the
    trimmed slice is not an integer; other fields of the line are unaffected.
    """
    name = tx.file_name("path")
    return lines.select(
        "path", "offset", "line", "landed_at",
        F.substring(name, STATION.start, STATION.length).alias("station"),
        _int_slice(YEAR).alias("year"), _int_slice(MONTH).alias("month"),
        _int_slice(DAY).alias("day"), _int_slice(HOUR).alias("hour"),
        _int_slice(TEMPERATURE).alias("temperature"),
        _int_slice(DEW_POINT).alias("dew_point"))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_readings(read_lines(spark, tables_dir, TABLE))


def valid(value: str) -> Column:
    """The value is parsed and is not the missing marker."""
    return F.col(value).isNotNull() & (F.col(value) != MISSING)


def station_means(readings: DataFrame) -> DataFrame:
    """Mean temperature per station, truncated toward zero, and readings used."""
    return agg.truncated_mean(readings.where(F.col("temperature").isNotNull()),
                              "station", "temperature", MISSING, "mean_temp", "n")


def station_temperature_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean air temperature per station, missing readings skipped."""
    return station_means(_readings(spark, tables_dir))


def run_station_temperature_mean(spark: SparkSession, input_path: str, output: str,
                                 on_bad: str = "reject") -> DataFrame:
    """Write ``station TAB mean`` lines; short or unparsable lines are rejected."""
    readings = parse_readings(distinct_lines(read_landing(spark, input_path)))
    result = station_means(readings)
    write_with_rejects(result, readings.where(F.col("temperature").isNull()), output,
                       ["station", "mean_temp"], inputs=[input_path], on_bad=on_bad)
    return result


def station_yearly_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature and reading count per station and year."""
    r = _readings(spark, tables_dir).where(F.col("year").isNotNull() & valid("temperature"))
    return r.groupBy("station", "year").agg(F.max("temperature").alias("max_temp"),
                                            F.count(F.lit(1)).alias("n"))


def observation_time(year: str = "year", month: str = "month", day: str = "day",
                     hour: str | None = "hour") -> Column:
    """The reading's time (UTC, without a zone), NULL for an impossible date or hour.

    Landing times are stored without a zone too, so differences between the
    two never depend on the session's time zone.
    """
    h = F.col(hour) if hour else F.lit(0)
    return F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), h,
                                    F.lit(0), F.lit(0).cast("decimal(8,6)"))


def station_daily_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature (tenths, as a double) per station and calendar day."""
    r = _readings(spark, tables_dir).withColumn(
        "day_date", observation_time(hour=None).cast("date"))
    r = r.where(F.col("day_date").isNotNull() & valid("temperature"))
    return r.groupBy("station", F.col("day_date").alias("day")).agg(
        F.avg("temperature").alias("mean_temp"), F.count(F.lit(1)).alias("n"))


def station_monthly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly minimum and maximum of temperature and dew point per station.

    The missing marker is ignored per field; a month whose values of one field
    are all missing gets NULL for that field. Minima and maxima do not change
    with copies of a line, so the lines are read as delivered.
    """
    r = parse_readings(delivered_lines(spark, tables_dir, TABLE)).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("temperature").isNotNull() & F.col("dew_point").isNotNull())
    t = F.when(F.col("temperature") != MISSING, F.col("temperature"))
    d = F.when(F.col("dew_point") != MISSING, F.col("dew_point"))
    return r.groupBy("station", "year", "month").agg(
        F.min(t).alias("min_temp"), F.max(t).alias("max_temp"),
        F.min(d).alias("min_dew"), F.max(d).alias("max_dew"))


def station_missing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: lines, rejected lines, missing readings and their share."""
    r = _readings(spark, tables_dir)
    out = r.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("temperature").isNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("temperature") == MISSING, 1)).alias("missing"))
    usable = F.col("lines") - F.col("rejected")
    return out.withColumn("missing_share",
                          F.when(usable > 0, F.col("missing") / usable).cast("double"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid temperatures per station.

    ``percentile_approx`` keeps a mergeable quantile summary per station in
    every task, so a station holding many rows is never gathered in one task;
    ``accuracy`` 10,000 bounds the rank error at 0.01% of the readings.
    """
    r = _readings(spark, tables_dir).where(valid("temperature"))
    return r.groupBy("station").agg(
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n")
    ).select("station", F.col("_q")[0].cast("int").alias("p50"),
             F.col("_q")[1].cast("int").alias("p90"), "n")


def weather_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: lines landed and lines observed over a day earlier."""
    r = _readings(spark, tables_dir).withColumn("obs", observation_time())
    r = r.where(F.col("landed_at").isNotNull() & F.col("obs").isNotNull())
    stale = (F.col("landed_at") - F.col("obs")) > F.expr("INTERVAL 24 HOURS")
    return r.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(stale, 1)).alias("stale"))


def station_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: hours with a valid temperature and hours without one.

    A reading hour counts once however many files repeat it; ``missing_hours``
    is 24 minus the covered hours, so outages and gaps in the feed show up
    per day.
    """
    r = _readings(spark, tables_dir).withColumn("obs", observation_time())
    r = r.where(F.col("obs").isNotNull() & valid("temperature"))
    covered = r.groupBy("station", F.to_date("obs").alias("day")).agg(
        F.count_distinct(F.hour("obs")).cast("int").alias("hours"))
    return covered.withColumn("missing_hours", (F.lit(24) - F.col("hours")).cast("int"))


def station_temperature_trend(spark: SparkSession, tables_dir: str,
                              min_years: int = 3) -> DataFrame:
    """Least-squares slope and intercept of annual mean temperature on year.

    Annual means come from one aggregation, the regression from a second over
    at most one row per station and year; stations with fewer than
    ``min_years`` years are left out.
    """
    r = _readings(spark, tables_dir).where(F.col("year").isNotNull() & valid("temperature"))
    annual = r.groupBy("station", "year").agg(F.avg("temperature").alias("mean_temp"))
    fit = annual.groupBy("station").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.regr_slope("mean_temp", F.col("year").cast("double")).alias("slope"),
        F.regr_intercept("mean_temp", F.col("year").cast("double")).alias("intercept"))
    return fit.where(F.col("years") >= min_years)


# -- typed readings, gaps and anomalies ---------------------------------------------

MEASURES = ["air_temp", "dew_point", "sea_level_pressure", "wind_direction", "wind_speed",
            "sky_cover", "precip_1h", "precip_6h"]


def typed_readings(lines: DataFrame) -> DataFrame:
    """Station, hour and all eight measures per line, with ``reason`` for unusable ones.

    ``reason`` is NULL for a good line, else ``hour`` (no real date and hour) or
    the first measure that is cut off or no integer. Missing values are NULL.
    """
    values = {m: _int_slice(Slice(m, 15 + 6 * k, 5)) for k, m in enumerate(MEASURES)}
    rows = parse_readings(lines).select(
        "path", "offset", "line", "landed_at", "station",
        observation_time().cast("timestamp").alias("hour"),
        *[v.alias(m) for m, v in values.items()])
    reason = F.when(F.col("hour").isNull(), "hour")
    for m in MEASURES:
        reason = reason.when(F.col(m).isNull(), m)
    return rows.withColumn("reason", reason).withColumns(
        {m: F.nullif(F.col(m), F.lit(MISSING)) for m in MEASURES})


def hourly_weather(lines: DataFrame) -> DataFrame:
    """One row per station and hour: the good line that landed last, then the last by position."""
    good = typed_readings(lines).where(F.col("reason").isNull())
    order = F.struct(F.col("landed_at").isNotNull(), "landed_at", "path", "offset")
    best = good.groupBy("station", "hour").agg(
        F.max_by(F.struct(*MEASURES, "path", "offset"), order).alias("b"))
    return best.select("station", "hour", "b.*")


def weather_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed hourly weather table; copies of a line cannot change the winner."""
    return hourly_weather(delivered_lines(spark, tables_dir, TABLE))


def run_weather_table(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write the weather table to ``<output>/readings`` and unusable lines to ``quarantine``."""
    check_output(output, [input_path])
    lines = distinct_lines(read_landing(spark, input_path))
    result = hourly_weather(lines)
    result.write.mode("overwrite").parquet(f"{output.rstrip('/')}/readings")
    typed_readings(lines).where(F.col("reason").isNotNull()).select(
        "path", "offset", "line", "reason").write.mode("overwrite").parquet(
        f"{output.rstrip('/')}/quarantine")
    return result


def timed_temperatures(lines: DataFrame) -> DataFrame:
    """Lines with a real date and hour and a temperature: ``hour`` and ``temp`` per line."""
    rows = parse_readings(lines).where(valid("temperature"))
    return rows.select("path", "offset", "station", observation_time().cast("timestamp").alias("hour"),
                       F.col("temperature").alias("temp")).where(F.col("hour").isNotNull())


def temperature_gaps(readings: DataFrame) -> DataFrame:
    """Unbroken runs of hours without a temperature between two hours with one.

    The previous hour is looked up within a station's year, so a station with
    very many readings is spread over its years; gaps across the turn of a year
    come from one row per station and year.
    """
    hours = readings.select("station", F.expr("unix_seconds(hour) div 3600").alias("h"),
                            F.year("hour").alias("year")).distinct()
    inside = hours.withColumn("before", F.lag("h").over(
        Window.partitionBy("station", "year").orderBy("h"))).select("station", "before", "h")
    years = hours.groupBy("station", "year").agg(F.min("h").alias("h"), F.max("h").alias("last"))
    across = years.withColumn("before", F.lag("last").over(
        Window.partitionBy("station").orderBy("year"))).select("station", "before", "h")
    at = lambda hour: F.timestamp_seconds(hour * 3600)
    return inside.unionByName(across).where(F.col("h") - F.col("before") > 1).select(
        "station", at(F.col("before") + 1).alias("gap_start"), at(F.col("h") - 1).alias("gap_end"),
        (F.col("h") - F.col("before") - 1).alias("missing_hours"))


def station_hourly_temperature_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages per station; copies of a line cover no further hour."""
    return temperature_gaps(timed_temperatures(delivered_lines(spark, tables_dir, TABLE)))


def temperature_anomalies(readings: DataFrame, spreads: float = 3.0) -> DataFrame:
    """Readings more than ``spreads`` standard deviations from their station's month."""
    rows = readings.withColumn("month", F.month("hour"))
    usual = rows.groupBy("station", "month").agg(F.avg("temp").alias("normal"),
                                                 F.stddev_samp("temp").alias("spread"))
    far = F.abs(F.col("temp") - F.col("normal")) > spreads * F.col("spread")
    return rows.join(usual.where("spread > 0"), ["station", "month"]).where(far).select(
        "path", "offset", "station", "hour", "temp", "normal", "spread")


def station_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty sensors and extreme weather: readings far from the usual for the month."""
    return temperature_anomalies(timed_temperatures(read_lines(spark, tables_dir, TABLE)))


# -- reference SQL (DuckDB, tables registered as views) ---------------------------

def _slice_int(start: int, length: int) -> str:
    return (f"(case when length(line) >= {start + length - 1} then "
            f"{sp.parse_int(f'trim(substring(line, {start}, {length}))')} end)")


_READINGS = f"""with l as ({sp.distinct_lines('weather_lines')}),
r as (select path, "offset", line, landed_at,
             substring({sp.file_name()}, 6, 5) as station,
             {_slice_int(1, 4)} as year, {_slice_int(6, 2)} as month, {_slice_int(9, 2)} as day,
             {_slice_int(12, 2)} as hour, {_slice_int(15, 5)} as temperature,
             {_slice_int(21, 5)} as dew_point
      from l)"""

STATION_MEANS_SQL = f"""{_READINGS},
v as (select station, sum(temperature) as s, count(*) as n from r
      where temperature is not null and temperature <> -9999 group by station)
select station, cast(case when s >= 0 then s // n else -((-s) // n) end as integer) as mean_temp, n
from v"""

YEARLY_MAX_SQL = f"""{_READINGS}
select station, year, max(temperature) as max_temp, count(*) as n from r
where year is not null and temperature is not null and temperature <> -9999
group by station, year"""

DAILY_MEANS_SQL = f"""{_READINGS},
d as (select station, temperature,
             cast(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') as date)
             as day_date
      from r where year is not null and month is not null and day is not null)
select station, day_date as day, avg(temperature) as mean_temp, count(*) as n from d
where day_date is not null and temperature is not null and temperature <> -9999
group by station, day_date"""

MONTHLY_EXTREMES_SQL = f"""{_READINGS}
select station, year, month,
       min(temperature) filter (where temperature <> -9999) as min_temp,
       max(temperature) filter (where temperature <> -9999) as max_temp,
       min(dew_point) filter (where dew_point <> -9999) as min_dew,
       max(dew_point) filter (where dew_point <> -9999) as max_dew
from r where year is not null and month is not null and temperature is not null
  and dew_point is not null
group by station, year, month"""

MISSING_RATE_SQL = f"""{_READINGS},
c as (select station, count(*) as lines, count(*) filter (where temperature is null) as rejected,
             count(*) filter (where temperature = -9999) as missing from r group by station)
select *, case when lines - rejected > 0 then missing / (lines - rejected) end as missing_share
from c"""

LANDING_LAG_SQL = f"""{_READINGS},
o as (select landed_at,
             try_strptime(printf('%04d-%02d-%02d %02d', year, month, day, hour), '%Y-%m-%d %H')
             as obs
      from r where landed_at is not null and year is not null and month is not null
        and day is not null and hour is not null)
select cast(landed_at as date) as landing_day, count(*) as lines,
       count(*) filter (where landed_at - obs > interval 24 hours) as stale
from o where obs is not null group by 1"""

DAILY_COVERAGE_SQL = f"""{_READINGS},
v as (select station, try_strptime(printf('%04d-%02d-%02d %02d', year, month, day, hour),
                                   '%Y-%m-%d %H') as obs
      from r where year is not null and month is not null and day is not null
        and hour is not null and temperature is not null and temperature <> -9999)
select station, cast(obs as date) as day, cast(count(distinct hour(obs)) as integer) as hours,
       cast(24 - count(distinct hour(obs)) as integer) as missing_hours
from v where obs is not null group by 1, 2"""

TEMPERATURE_TREND_SQL = f"""{_READINGS},
a as (select station, year, avg(temperature) as mean_temp from r
      where year is not null and temperature is not null and temperature <> -9999
      group by station, year)
select station, cast(count(*) as integer) as years, regr_slope(mean_temp, year) as slope,
       regr_intercept(mean_temp, year) as intercept
from a group by station having count(*) >= 3"""
