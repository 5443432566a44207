"""Vehicles on the road at the same time, and trips of one vehicle that overlap.

Both read silver as the delivery refresh leaves it and count through events: a trip adds one
at its start and takes one away at its end. Events of the same minute are folded first, so a
window holds at most one row per minute, whatever the number of trips, and trips are never
paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.functions import dates
from tripline.plans import logbooks, refresh
from tripline.sources import tables

DAY_MINUTES = 1440


def timed_trips(silver: DataFrame) -> DataFrame:
    """Trips with a valid start ``_from`` and a valid end ``_to`` after it, copies included."""
    timed = silver.withColumns({"_from": dates.minute_timestamp("data_inicio"), "_to": dates.minute_timestamp("data_fim")})
    return timed.where(F.col("_from") < F.col("_to"))


def trips_with_overlaps(silver: DataFrame) -> DataFrame:
    """Trips that overlap others of the same logbook, with the number of those in ``overlaps``.

    A trip overlaps all that start before its end, but for those that end by its start and itself.
    """
    tables.ensure_checkpoint_dir(silver.sparkSession)
    trips = timed_trips(silver).distinct().checkpoint()
    events = trips.select("logbook", F.col("_from").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")).unionAll(
        trips.select("logbook", "_to", F.lit(0), F.lit(1)))
    per_minute = events.groupBy("logbook", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    so_far = Window.partitionBy("logbook").orderBy("at")
    timeline = per_minute.select(
        "logbook", "at", F.sum("ends").over(so_far).alias("_ended"), (F.sum("starts").over(so_far) - F.col("starts")).alias("_begun"))
    at_start = timeline.select("logbook", F.col("at").alias("_from"), "_ended")
    at_end = timeline.select("logbook", F.col("at").alias("_to"), "_begun")
    counted = trips.join(at_start, ["logbook", "_from"]).join(at_end, ["logbook", "_to"])
    return counted.withColumn("overlaps", F.col("_begun") - F.col("_ended") - 1).where(F.col("overlaps") > 0)


def peak_in_use(silver: DataFrame) -> DataFrame:
    """Per calendar day with a vehicle in use: the most in one minute, and the first such minute."""
    spans = timed_trips(silver).select("logbook", "_from", "_to").distinct()
    last_day = F.to_date(F.col("_to") - F.expr("INTERVAL 1 MINUTE"))
    midnight = F.col("day").cast("timestamp_ntz")
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("_from"), last_day))).select(
        "logbook", "day",
        F.greatest(dates.minutes_between(midnight, F.col("_from")), F.lit(0)).alias("start"),
        F.least(dates.minutes_between(midnight, F.col("_to")), F.lit(DAY_MINUTES)).alias("end"),
    ).distinct()
    earlier = Window.partitionBy("logbook", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # of each trip, only the minutes that no earlier one of the vehicle covers
    in_use = days.withColumn("covered", F.max("end").over(earlier)).select(
        "day", F.greatest("start", "covered").alias("start"), "end").where(F.col("start") < F.col("end"))
    changes = in_use.select("day", F.col("start").alias("minute"), F.lit(1).alias("change")).unionAll(
        in_use.select("day", "end", F.lit(-1)))
    per_minute = changes.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    running = per_minute.withColumn("vehicles", F.sum("change").over(Window.partitionBy("day").orderBy("minute")))
    top = running.groupBy("day").agg(F.max(F.struct("vehicles", (-F.col("minute")).alias("minute"))).alias("top"))
    minute = -F.col("top.minute")
    return top.select(
        F.date_format("day", dates.DAY_KEY_FORMAT).alias("day"), F.col("top.vehicles").alias("peak"),
        F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60).alias("peak_at"))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of one vehicle that overlap in time, which a true logbook can't contain."""
    return trips_with_overlaps(refresh.final_silver(logbooks.whole_input(spark, data_dir))).select(
        "logbook", "delivery_id", "data_inicio", "data_fim", "local_inicio", "local_fim", "distancia", "overlaps")


def peak_vehicles_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most vehicles on the road at the same time on each day, to size the fleet."""
    return peak_in_use(refresh.final_silver(logbooks.whole_input(spark, data_dir)))
