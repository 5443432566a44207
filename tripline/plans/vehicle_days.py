"""Silver as deliveries leave it: vehicle-days, many of them in one stored partition.

A delivery replaces whole vehicle-days. A partition for each of them would take a folder and a file
for every vehicle and day, so silver is partitioned by day and by a group of logbooks, which stays at
a few partitions a day however many vehicles there are.

``replace`` writes the partitions of the vehicle-days it is given again, with the rows of all other
vehicle-days in them. These rows are first stored in the table ``<silver>_replacing``, which counts
instead of the partitions it holds while it has any. Wherever a replacement is cut short, no other
vehicle loses a row, and the next one completes it. Where silver has none of these partitions yet,
there is nothing to lose, and rows are written to it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources import tables

DAY = "dt_refe"
PAIR = ("logbook", DAY)
GROUP = "logbook_group"
GROUPS = 2
STORED_BY = (DAY, GROUP)


def grouped(rows: DataFrame) -> DataFrame:
    """``rows`` with the group of their logbook, as silver stores them."""
    return rows.withColumn(GROUP, F.pmod(F.xxhash64("logbook"), F.lit(GROUPS)).cast("int"))


def _waiting(spark: SparkSession, silver: str) -> DataFrame | None:
    """Rows of a replacement that isn't settled yet."""
    name = f"{silver}_replacing"
    if spark.catalog.tableExists(name) and not spark.table(name).isEmpty():
        return spark.table(name)
    return None


def current_rows(spark: SparkSession, silver: str) -> DataFrame:
    """All rows of table ``silver``, without the group."""
    rows, waiting = spark.table(silver), _waiting(spark, silver)
    if waiting is not None:
        # a few rows for each calendar day
        parts = F.broadcast(waiting.select(*STORED_BY).distinct())
        rows = rows.join(parts, [*STORED_BY], "left_anti").unionByName(waiting, allowMissingColumns=True)
    return rows.drop(GROUP)


def settle(spark: SparkSession, silver: str, path: str, write: bool = True) -> None:
    """Let go of the rows that a replacement has stored beside ``silver``, after they have been
    written to it; ``write=False`` is for a caller that knows they have."""
    waiting = _waiting(spark, silver)
    if waiting is not None:
        if write:
            tables.replace_partitions(spark, waiting, silver, path, STORED_BY)
        tables.empty_table(spark, f"{silver}_replacing")


def replace(
    spark: SparkSession,
    rows: DataFrame,
    silver: str,
    path: str,
    gone: DataFrame | None = None,
    settled: bool = True,
    pairs: DataFrame | None = None,
) -> None:
    """Replace in table ``silver``, stored at ``path``, the vehicle-days that occur in ``rows``, and
    remove those of ``gone`` that don't; all others stay.

    With ``settled=False`` the rows stored beside silver stay until ``settle`` is called, so that a
    job that repeats its steps after a failure finds silver whole. ``pairs`` has the vehicle-days of
    ``rows``, for callers that know them without computing the rows.
    """
    if not spark.catalog.tableExists(silver):
        tables.write_table(grouped(rows), silver, path, partition_by=STORED_BY)
        return
    settle(spark, silver, path)
    tables.ensure_checkpoint_dir(spark)
    touched = (rows if pairs is None else pairs).select(*PAIR)
    touched = (touched if gone is None else touched.unionAll(gone.select(*PAIR))).distinct().checkpoint()
    # a few rows for each calendar day
    shared = grouped(touched).select(*STORED_BY).distinct()
    parts = {tuple(r) for r in shared.collect()}
    if not parts:
        return
    stored = spark.table(silver).where(F.col(DAY).isin(sorted({day for day, _ in parts})))
    held = parts & {tuple(r) for r in stored.select(*STORED_BY).distinct().collect()}
    if not held:
        tables.replace_partitions(spark, grouped(rows), silver, path, STORED_BY)
        return
    kept = stored.join(F.broadcast(shared), [*STORED_BY], "left_semi").join(touched, [*PAIR], "left_anti")
    tables.write_table(kept.unionByName(grouped(rows), allowMissingColumns=True), f"{silver}_replacing", f"{path}_replacing")
    replacing = spark.table(f"{silver}_replacing")
    tables.replace_partitions(spark, replacing, silver, path, STORED_BY)
    if gone is not None:
        emptied = held - {tuple(r) for r in replacing.select(*STORED_BY).distinct().collect()}
        tables.drop_partitions(spark, silver, [{DAY: day, GROUP: str(group)} for day, group in sorted(emptied)])
    if settled:
        settle(spark, silver, path, write=False)


def add(spark: SparkSession, rows: DataFrame, silver: str, path: str) -> None:
    """Add ``rows`` to table ``silver`` beside those of their vehicle-days."""
    settle(spark, silver, path)
    tables.append_rows(spark, grouped(rows).hint("rebalance", *STORED_BY), silver)
