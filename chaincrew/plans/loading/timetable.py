"""Measure ingestion latency by replaying refresh schedules against row availability times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    col,
    collect_list,
    convert_timezone,
    count,
    count_distinct,
    explode,
    floor,
    hour,
    lit,
    minute,
    month,
    pmod,
    sequence,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
)

from chaincrew.operators.skew import join_summary
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import CHARTING, PLAYS

MICROSECONDS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROSECONDS_PER_SECOND
MINUTES_PER_DAY = 24 * 60
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)


@dataclass(frozen=True)
class Schedule:
    """A cron-style schedule that matches on month, weekday, hour and minute in ``zone``."""

    weekdays: tuple[int, ...]
    hours: tuple[int, ...]
    minutes: tuple[int, ...]
    months: tuple[int, ...] = (9, 10, 11, 12, 1, 2)
    zone: str = "America/Sao_Paulo"

    def is_on_run_date(self, epoch_minute: Column) -> Column:
        local_ts = self._local(epoch_minute)
        return month(local_ts).isin(*self.months) & weekday(local_ts).isin(
            *self.weekdays
        )

    def is_run(self, epoch_minute: Column) -> Column:
        local_ts = self._local(epoch_minute)
        is_run_time = minute(local_ts).isin(*self.minutes) & hour(local_ts).isin(
            *self.hours
        )
        return is_run_time & self.is_on_run_date(epoch_minute)

    def _local(self, epoch_minute: Column) -> Column:
        """Convert to local time as a ``timestamp_ntz``, independent of the session time zone."""
        utc_ts = timestamp_add(
            "MINUTE", epoch_minute, lit("1970-01-01").cast("timestamp_ntz")
        )
        return convert_timezone(lit("UTC"), lit(self.zone), utc_ts)


PLAYS_SCHEDULE = Schedule(
    (TUESDAY, FRIDAY, SATURDAY, SUNDAY),
    hours=(*range(6), *range(17, 24)),
    minutes=(0, 20, 40),
)
CHARTING_SCHEDULE = Schedule(
    (WEDNESDAY, THURSDAY), hours=(0, 1, 2, 21, 22, 23), minutes=(45,)
)


def refresh_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled plays and charting runs that ingest new rows, with the rows' wait times.

    A play is available at its snap and a charting row when it is pulled. Duplicates count once.
    Wait times are in seconds. Rows without a timestamp are grouped under a null ``run_at``.
    """
    plays = read_table(spark, data_dir, PLAYS).withColumnRenamed("time_of_day", "ready")
    charting = read_table(spark, data_dir, CHARTING).withColumnRenamed(
        "date_pulled", "ready"
    )
    play_stats = aggregate_by_scheduled_run(plays, "play_id", PLAYS_SCHEDULE)
    charting_stats = aggregate_by_scheduled_run(
        charting, "charting_id", CHARTING_SCHEDULE
    )
    return play_stats.select(lit(PLAYS.name).alias("dataset"), "*").union(
        charting_stats.select(lit(CHARTING.name), "*")
    )


def aggregate_by_scheduled_run(
    rows: DataFrame, identity: str, schedule: Schedule
) -> DataFrame:
    """Aggregate rows by season and the first scheduled run at or after their ``ready`` timestamp.

    Rows are pre-aggregated by game and minute, and run times are computed once per distinct day.
    """
    micros_to_next_minute = pmod(-unix_micros("ready"), lit(MINUTE))
    ready_minute = call_function(
        "div", unix_micros("ready") + micros_to_next_minute, lit(MINUTE)
    )
    minute_totals = (
        rows.select("season", "game_id", identity, "ready")
        .distinct()
        .groupBy("season", "game_id", ready_minute.alias("minute"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(micros_to_next_minute / MICROSECONDS_PER_SECOND).alias("total_wait"),
            F.max(micros_to_next_minute / MICROSECONDS_PER_SECOND).alias("max_wait"),
        )
        .withColumn("day", floor(col("minute") / MINUTES_PER_DAY))
    )
    days = rows.select(floor(ready_minute / MINUTES_PER_DAY).alias("day")).distinct()
    run_at = timestamp_micros(col("run") * MINUTE)
    seconds_to_run = 60.0 * (col("run") - col("minute"))
    total_wait = F.sum(col("total_wait") + seconds_to_run * col("n_rows"))
    return (
        join_summary(
            minute_totals, _get_scheduled_runs(days, schedule), ["day"], "left"
        )
        .withColumn(
            "run", array_min(F.filter("runs", lambda run: run >= col("minute")))
        )
        .groupBy("season", run_at.alias("run_at"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("game_id").alias("n_games"),
            (total_wait / F.sum("n_rows")).alias("mean_wait"),
            F.max(col("max_wait") + seconds_to_run).alias("max_wait"),
        )
    )


def _get_scheduled_runs(days: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each UTC ``day`` with its ``runs`` and at least one later run, in epoch minutes.

    A local date spans two UTC days, so taking four days that overlap run dates guarantees
    coverage beyond the first run date.
    """

    def overlaps_run_date(day: Column) -> Column:
        start_minute = day * MINUTES_PER_DAY
        return schedule.is_on_run_date(start_minute) | schedule.is_on_run_date(
            start_minute + MINUTES_PER_DAY - 1
        )

    candidate_days = F.slice(
        F.filter(sequence("day", col("day") + 372), overlaps_run_date), 1, 4
    )
    start_minute = col("coming_day") * MINUTES_PER_DAY
    return (
        days.repartition(days.sparkSession.sparkContext.defaultParallelism, "day")
        .withColumn("coming_day", explode(candidate_days))
        .withColumn(
            "run", explode(sequence(start_minute, start_minute + MINUTES_PER_DAY - 1))
        )
        .filter(schedule.is_run(col("run")))
        .groupBy("day")
        .agg(collect_list("run").alias("runs"))
    )
