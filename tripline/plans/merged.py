"""Silver in few files: vehicle-days merged into files by day.

Deliveries replace whole vehicle-days, which leaves several files for each day. ``merge`` moves
these rows into a second table stored by day, ``<silver>_merged``.
Later deliveries go on writing vehicle-days to silver itself, and those stand for the same
vehicle-days in the merged table until the next merge: ``current_rows`` is silver as a whole.

A merge replaces days that hold rows of other vehicles, merged before. These rows are first stored in
the table ``<silver>_merging``, which counts instead of the merged days while it has any. The rows of
silver itself stay there until the merged days are written. Wherever a merge is cut short, silver
reads the same, and the next merge completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.plans import vehicle_days
from tripline.plans.vehicle_days import DAY, PAIR
from tripline.sources import tables

ROWS_PER_FILE = 1_000_000


def _merged_rows(spark: SparkSession, silver: str) -> DataFrame:
    merged = spark.table(f"{silver}_merged")
    if not spark.catalog.tableExists(f"{silver}_merging"):
        return merged
    merging = spark.table(f"{silver}_merging")
    if merging.isEmpty():
        return merged
    return merged.join(merging.select(DAY).distinct(), DAY, "left_anti").unionByName(merging, allowMissingColumns=True)


def current_rows(spark: SparkSession, silver: str) -> DataFrame:
    """All rows of table ``silver``, merged or not; a vehicle-day not yet merged replaces its merged rows."""
    recent = vehicle_days.current_rows(spark, silver)
    if not spark.catalog.tableExists(f"{silver}_merged"):
        return recent
    kept = _merged_rows(spark, silver).join(recent.select(*PAIR).distinct(), [*PAIR], "left_anti")
    return recent.unionByName(kept, allowMissingColumns=True)


def _in_few_files(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """``rows`` distributed so that a day is written as at most one file per started ``rows_per_file``."""
    # one row for each calendar day
    files = F.broadcast(rows.groupBy(DAY).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files")))
    place = F.when(F.col("_files") > 1, F.pmod(F.xxhash64(*rows.columns), "_files")).otherwise(0)
    spread = rows.join(files, DAY).withColumn("_file", place)
    return spread.repartition(DAY, "_file").select(*rows.columns)


def _complete(spark: SparkSession, silver: str, path: str, rows_per_file: int) -> None:
    """Give the days of a merge that was cut short their waiting rows back, and let go of those."""
    merging = spark.table(f"{silver}_merging")
    if not merging.isEmpty():
        tables.replace_partitions(spark, _in_few_files(merging, rows_per_file), f"{silver}_merged", f"{path}_merged", [DAY], rebalance=False)
        tables.empty_table(spark, f"{silver}_merging")


def merge(spark: SparkSession, silver: str, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the vehicle-days that deliveries have left in ``silver``, stored at ``path``, into files by day.

    Only days with such vehicle-days are written again; replaced files are removed. No row changes,
    and merging again does nothing.
    """
    if not spark.catalog.tableExists(f"{silver}_merged"):
        tables.write_table(spark.table(silver).drop(vehicle_days.GROUP).limit(0), f"{silver}_merged", f"{path}_merged", partition_by=[DAY])
    if spark.catalog.tableExists(f"{silver}_merging"):
        _complete(spark, silver, path, rows_per_file)
    vehicle_days.settle(spark, silver, path)
    recent = spark.table(silver)
    if recent.isEmpty():
        return
    rows = recent.drop(vehicle_days.GROUP)
    merged = spark.table(f"{silver}_merged").join(F.broadcast(recent.select(DAY).distinct()), DAY, "left_semi")
    if not merged.isEmpty():
        kept = merged.join(recent.select(*PAIR).distinct(), [*PAIR], "left_anti")
        tables.write_table(kept, f"{silver}_merging", f"{path}_merging")
        rows = rows.unionByName(spark.table(f"{silver}_merging"), allowMissingColumns=True)
    tables.replace_partitions(spark, _in_few_files(rows, rows_per_file), f"{silver}_merged", f"{path}_merged", [DAY], rebalance=False)
    if spark.catalog.tableExists(f"{silver}_merging"):
        tables.empty_table(spark, f"{silver}_merging")
    tables.empty_table(spark, silver)


def split(spark: SparkSession, silver: str, path: str, days: DataFrame) -> None:
    """Store the days that occur in ``days`` as vehicle-days again, for jobs that add rows to vehicle-days
    or remove them; without merged files nothing happens."""
    if not spark.catalog.tableExists(f"{silver}_merged"):
        return
    if spark.catalog.tableExists(f"{silver}_merging"):
        _complete(spark, silver, path, ROWS_PER_FILE)
    merged = spark.table(f"{silver}_merged")
    # one value for each calendar day
    chosen = [r[DAY] for r in merged.select(DAY).distinct().join(days.select(DAY), DAY, "left_semi").collect()]
    vehicle_days.settle(spark, silver, path)
    rows = merged.where(F.col(DAY).isin(chosen)).join(spark.table(silver).select(*PAIR).distinct(), [*PAIR], "left_anti")
    vehicle_days.replace(spark, rows, silver, path)
    tables.drop_partitions(spark, f"{silver}_merged", [{DAY: day} for day in chosen])


def stored_files(spark: SparkSession, silver: str) -> DataFrame:
    """Number of stored files that hold rows of each day (dt_refe, files)."""
    names = [n for n in (silver, f"{silver}_merged") if spark.catalog.tableExists(n)]
    found = [spark.table(n).select(DAY, F.col("_metadata.file_path").alias("file")).distinct() for n in names]
    return found[0].unionByName(found[-1]).distinct().groupBy(DAY).agg(F.count(F.lit(1)).alias("files"))
