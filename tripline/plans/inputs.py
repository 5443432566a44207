"""Loading the delivery tables from a folder, and the lazily cleaned trip rows.

The folder holds one Parquet dataset per table, named ``<table>.parquet``:
``trip_delivery`` (one row per delivered file), ``trip_log`` (trip rows of parsed
deliveries) and ``delivery_lines`` (raw lines of text deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import clean


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trip_log")


def trip_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trip_delivery")


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "delivery_lines")


def transformed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip_log rows after the silver transform chain, no row dropped."""
    return clean.transform_chain(trip_log(spark, data_dir), clean.silver_transforms())


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver rows of all of trip_log as one batch, computed lazily (nothing stored)."""
    return clean.to_silver(trip_log(spark, data_dir))


def silver_with_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with the logbook and arrival time of the delivery they came in."""
    manifest = trip_delivery(spark, data_dir).select("delivery_id", "logbook", "delivered_at")
    return silver_trips(spark, data_dir).join(manifest, "delivery_id", "inner")


def arrival_split(spark: SparkSession, data_dir: str, cutoff: str = "2019-07-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """trip_log rows of deliveries that arrived before ``cutoff`` and of all other deliveries."""
    manifest = trip_delivery(spark, data_dir).select(
        "delivery_id", (F.col("delivered_at") < F.lit(cutoff).cast("timestamp_ntz")).alias("_early")
    )
    rows = trip_log(spark, data_dir).join(manifest, "delivery_id", "inner")
    early = rows.where(F.col("_early")).drop("_early")
    late = rows.where(~F.col("_early")).drop("_early")
    return early, late
