"""Refresh queries and per-vehicle reports over the refreshed silver layer.

Each function named after a query takes ``(spark, data_dir)`` and returns a DataFrame.
Per-vehicle reports read the silver that the delivery refresh leaves behind; they compute
it in one set-based pass (``refresh.final_silver``) rather than replaying the refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.functions import dates, labels, measures
from tripline.plans import inputs, refresh
from tripline.plans.daily import SILVER_TRIPS_SQL, measures_sql
from tripline.sources import tables

FINAL_SILVER_SQL = f"""
WITH s AS (
  SELECT x.*, d.logbook, d.delivered_at
  FROM ({SILVER_TRIPS_SQL}) x JOIN trip_delivery d USING (delivery_id) WHERE d.payload = 'rows'),
w AS (
  SELECT dt_refe, logbook, delivery_id FROM (SELECT DISTINCT dt_refe, logbook, delivery_id, delivered_at FROM s)
  QUALIFY row_number() OVER (PARTITION BY dt_refe, logbook ORDER BY delivered_at DESC, delivery_id DESC) = 1)
SELECT s.* EXCLUDE (delivered_at) FROM s JOIN w USING (dt_refe, logbook, delivery_id)
"""

DELIVERY_REFRESH_SQL = f"""
SELECT dt_refe, {measures_sql()}
FROM (SELECT *,
        CASE WHEN regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
             THEN CAST(trim(distancia) AS DECIMAL(28,10)) END AS dist,
        CASE WHEN regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
             THEN CAST(CAST(trim(distancia) AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) END AS units
      FROM ({FINAL_SILVER_SQL}) f) m
GROUP BY dt_refe
"""
REFRESH_RESTART_SQL = DELIVERY_REFRESH_SQL

LOGBOOK_MONTHLY_SUMMARY_SQL = f"""
SELECT logbook, substr(dt_refe, 1, 7) AS month, count(*) AS trips,
  count(*) FILTER (WHERE categoria = 'negocio') AS business,
  count(*) FILTER (WHERE categoria = 'pessoal') AS personal,
  CAST(round(sum(CASE WHEN regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
                      THEN CAST(trim(distancia) AS DECIMAL(28,10)) END), 2) AS DECIMAL(20,2)) AS km,
  CAST(count(DISTINCT dt_refe) AS INT) AS active_days
FROM ({FINAL_SILVER_SQL}) f GROUP BY ALL
"""
FIRST_LAST_TRIP_PER_LOGBOOK_DAY_SQL = f"""
WITH t AS (
  SELECT logbook, dt_refe,
    CASE WHEN regexp_full_match(data_inicio, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(data_inicio, '%m-%d-%Y %H:%M') END AS s
  FROM ({FINAL_SILVER_SQL}) f)
SELECT logbook, dt_refe, count(*) AS trips, min(s) AS first_start, max(s) AS last_start FROM t GROUP BY ALL
"""
LOGBOOK_DAY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT logbook, CAST(dt_refe AS DATE) AS day FROM ({FINAL_SILVER_SQL}) f),
p AS (SELECT logbook, day, lag(day) OVER (PARTITION BY logbook ORDER BY day) AS prev FROM d)
SELECT logbook, strftime(prev + INTERVAL 1 DAY, '%Y-%m-%d') AS gap_start,
       strftime(day - INTERVAL 1 DAY, '%Y-%m-%d') AS gap_end, CAST(day - prev - 1 AS INT) AS days
FROM p WHERE prev IS NOT NULL AND day - prev > 1
"""


class RefreshInterrupted(RuntimeError):
    """Raised by the stop hook of ``refresh_restart`` to break a run at a chosen stage."""


def _rows_input(spark: SparkSession, data_dir: str) -> refresh.RefreshInput:
    return refresh.RefreshInput(
        manifest=inputs.trip_delivery(spark, data_dir).where(F.col("payload") == "rows"),
        rows=inputs.trip_log(spark, data_dir),
    )


def whole_input(spark: SparkSession, data_dir: str) -> refresh.RefreshInput:
    return refresh.RefreshInput(
        manifest=inputs.trip_delivery(spark, data_dir),
        rows=inputs.trip_log(spark, data_dir),
        lines=inputs.delivery_lines(spark, data_dir),
    )


def delivery_refresh(spark: SparkSession, data_dir: str, period: str = "all") -> DataFrame:
    """Gold after applying every parsed delivery in arrival order, a later file replacing
    the (logbook, day) pairs it holds."""
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark))
    return refresh.refresh(spark, _rows_input(spark, data_dir), lay, period=period)


def full_refresh(spark: SparkSession, data_dir: str, period: str = "all") -> DataFrame:
    """Gold after applying every delivery, parsed rows and raw files alike; files missing a
    required column are rejected and the run goes on."""
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark))
    return refresh.refresh(spark, whole_input(spark, data_dir), lay, period=period)


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    period: str = "month",
    interruptions: tuple[tuple[str, int], ...] = (("silver", 1), ("gold", 3), ("bronze", 5), ("journal", 7)),
) -> DataFrame:
    """The delivery refresh stopped after the given (stage, step number) points and started
    again each time; the final gold equals an uninterrupted run."""
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark))
    inp = _rows_input(spark, data_dir)
    pending = set(interruptions)
    seen_steps: list[str] = []

    def stop(stage: str, step: str) -> None:
        if step not in seen_steps:
            seen_steps.append(step)
        point = (stage, seen_steps.index(step))
        if point in pending:
            pending.discard(point)
            raise RefreshInterrupted(f"stopped after {stage} of step {step}")

    while True:
        try:
            return refresh.refresh(spark, inp, lay, period=period, stop=stop)
        except RefreshInterrupted:
            continue


def _final_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.final_silver(_rows_input(spark, data_dir))


def logbook_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and month: trips, business, personal, km driven and active days."""
    s = measures.prepare_measures(_final_silver(spark, data_dir)).withColumn("month", F.substring("dt_refe", 1, 7))
    return s.groupBy("logbook", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(labels.is_label("categoria", labels.BUSINESS)).alias("business"),
        F.count_if(labels.is_label("categoria", labels.PERSONAL)).alias("personal"),
        F.round(F.sum(measures.DIST), 2).try_cast("decimal(20,2)").alias("km"),
        F.count_distinct("dt_refe").cast("int").alias("active_days"),
    )


def first_last_trip_per_logbook_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: trips and the first and last valid start time."""
    s = _final_silver(spark, data_dir).withColumn("_start", dates.minute_timestamp("data_inicio"))
    return s.groupBy("logbook", "dt_refe").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("_start").alias("first_start"),
        F.max("_start").alias("last_start"),
    )


def logbook_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without trips inside each vehicle's logged period.

    The window runs over one row per (vehicle, day), so its size is bounded by the
    calendar, whatever the number of trips.
    """
    days = _final_silver(spark, data_dir).select("logbook", F.to_date("dt_refe").alias("day")).distinct()
    prev = F.lag("day").over(Window.partitionBy("logbook").orderBy("day"))
    with_prev = days.withColumn("prev", prev).where(F.col("prev").isNotNull())
    gap = F.datediff("day", "prev") - 1
    return with_prev.where(gap > 0).select(
        "logbook",
        F.date_format(F.date_add("prev", 1), "yyyy-MM-dd").alias("gap_start"),
        F.date_format(F.date_sub("day", 1), "yyyy-MM-dd").alias("gap_end"),
        gap.cast("int").alias("days"),
    )


def vehicle_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and month: days its delivered logbooks cover, days it drove on among them,
    and the share, to size the fleet.

    Covered days come from each delivery's declared period (at most one period of days per
    delivery); driven days are the (vehicle, day) pairs of silver after all deliveries, parsed
    rows and raw files alike.
    """
    manifest = inputs.trip_delivery(spark, data_dir)
    covered = manifest.select(
        "logbook", F.explode(F.sequence("period_start", "period_end")).alias("day")
    ).distinct()
    silver = refresh.final_silver(whole_input(spark, data_dir))
    active = silver.select("logbook", F.to_date("dt_refe").alias("day")).distinct()
    joined = covered.join(active.withColumn("_drove", F.lit(True)), ["logbook", "day"], "left")
    per_month = joined.groupBy("logbook", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("covered_days"),
        F.count_if(F.col("_drove")).alias("active_days"),
    )
    return per_month.withColumn("utilization", F.col("active_days") / F.col("covered_days"))
