"""Streaming ingest of delivered files from a landing folder into bronze.

Files are picked up by Spark's file stream source (each file once, tracked in the query's
checkpoint), parsed and validated exactly as the batch bronze ingest does, and appended to
a bronze folder. Each micro-batch writes its rows under its own ``_batch=<id>`` partition
with a dynamic partition overwrite, so a batch that is re-run after a failure replaces its
own output instead of appending it twice: together with the checkpoint this makes the
append exactly-once. Rejected files are written the same way to a rejected folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions import labels
from tripline.plans import layers
from tripline.sources import files

BATCH = "_batch"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def start_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the file ingest stream; with ``available_now`` it stops once every file that
    has landed is ingested (run it again later to pick up new files)."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.load(landing_dir).select(F.col("_metadata.file_path").alias("file_path"), "value")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        lines = files.file_lines(batch)
        records, rejected = layers.delivered_records(lines)
        _write_batch(records.select("delivery_id", *labels.TEXT_COLUMNS), bronze_dir, batch_id)
        _write_batch(rejected, rejected_dir, batch_id)

    writer = landed.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows appended by the stream so far."""
    schema = "delivery_id bigint, " + ", ".join(f"{c} string" for c in labels.TEXT_COLUMNS) + f", {BATCH} bigint"
    return spark.read.schema(schema).parquet(bronze_dir).drop(BATCH)
