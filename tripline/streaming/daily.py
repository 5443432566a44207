"""The daily summary kept current while trip rows arrive as a stream.

``start_daily_summary`` runs the silver cleaning on each arriving row (stateless), then a
stateful aggregation by day whose state holds the summary's partial measures (counts,
exact decimal sums, min and max). In update mode each micro-batch emits the days whose
state changed, with their complete new values; ``foreachBatch`` replaces exactly those
days in the gold table with a dynamic partition overwrite. Replaying a micro-batch after a
failure rewrites the same days with the same values, and the state itself is restored from
the checkpoint, so no row counts twice after a restart.

``start_late_trip_summary`` summarizes trips by trip day with an event-time watermark: a
day is published once, when the watermark passes its end, and trips arriving after that
(more than ``lateness`` behind the newest trip day seen) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions import measures
from tripline.operators import clean
from tripline.plans import layers
from tripline.sources import tables


def _summary_state(silver: DataFrame, keys: list) -> DataFrame:
    prepared = measures.prepare_measures(silver)
    return prepared.groupBy(*keys).agg(*measures.summary_aggregates())


def start_daily_summary(
    spark: SparkSession,
    trips: DataFrame,
    gold: layers.Layer,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming daily summary of the streaming DataFrame ``trips`` (raw rows)
    into table ``gold``."""
    state = _summary_state(clean.to_silver(trips), ["dt_refe"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        days = measures.finish_summary(batch, ["dt_refe"]).select(*layers.GOLD_COLUMNS)
        tables.replace_partitions(batch.sparkSession, days, gold.name, gold.path, gold.partition_by)

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_late_trip_summary(
    spark: SparkSession,
    trips: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "14 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Daily summaries by trip day, published once per day after the watermark passes it;
    trips later than ``lateness`` behind the newest trip day seen are dropped.

    ``trips`` also has ``delivered_at``, when the row's file arrived. A trip dated after that
    is a typing error and is left out; it would close all days before it."""
    silver = clean.to_silver(trips).withColumn("trip_day", F.to_timestamp("dt_refe", "yyyy-MM-dd"))
    silver = silver.where(F.col("trip_day") <= F.col("delivered_at"))
    prepared = measures.prepare_measures(silver.withWatermark("trip_day", lateness))
    state = prepared.groupBy(F.window("trip_day", "1 day").alias("day")).agg(*measures.summary_aggregates())
    keyed = state.withColumn("dt_refe", F.date_format(F.col("day.start"), "yyyy-MM-dd")).drop("day")

    def publish(batch: DataFrame, batch_id: int) -> None:
        days = measures.finish_summary(batch, ["dt_refe"]).select(*layers.GOLD_COLUMNS)
        (
            days.withColumn("_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(out_dir)
        )

    writer = keyed.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_late_trip_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days published so far by ``start_late_trip_summary``."""
    return spark.read.parquet(out_dir).drop("_batch")

