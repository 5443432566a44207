"""Table writes and reads of the stored layers, exercised on the delivery tables.

The early batch is every delivery that arrived before a cut-off time, the late batch every
other delivery; together they replay the situation of a late file replacing days that an
earlier load already wrote. Each function named after a query takes ``(spark, data_dir)``
and returns the table's rows after the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripline.functions import labels
from tripline.operators import clean
from tripline.plans import inputs, layers
from tripline.plans.cleaning import TRANSFORMED_TRIPS_SQL
from tripline.plans.daily import SILVER_TRIPS_SQL, measures_sql
from tripline.sources import files, tables

CUTOFF = "2019-07-01 00:00:00"
_COLS = ["delivery_id", *labels.TEXT_COLUMNS]

_EARLY = f"(SELECT delivery_id FROM trip_delivery WHERE delivered_at < TIMESTAMP '{CUTOFF}')"
EARLY_SILVER_SQL = f"SELECT * FROM ({SILVER_TRIPS_SQL}) s WHERE delivery_id IN {_EARLY}"
LATE_SILVER_SQL = f"SELECT * FROM ({SILVER_TRIPS_SQL}) s WHERE delivery_id NOT IN {_EARLY}"

SINK_PARQUET_SQL = "SELECT * FROM trip_log"
SINK_TABLE_APPEND_SQL = "SELECT * FROM trip_log"
SCAN_TABLE_BY_PATH_SQL = SILVER_TRIPS_SQL
SINK_REPLACE_PARTITIONS_SQL = f"""
SELECT * FROM ({EARLY_SILVER_SQL}) e WHERE dt_refe NOT IN (SELECT dt_refe FROM ({LATE_SILVER_SQL}) l)
UNION ALL SELECT * FROM ({LATE_SILVER_SQL}) l2
"""
SINK_MERGE_SCHEMA_SQL = f"""
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS observacao) FROM ({EARLY_SILVER_SQL}) e
WHERE dt_refe NOT IN (SELECT dt_refe FROM ({LATE_SILVER_SQL}) l)
UNION ALL SELECT * FROM ({LATE_SILVER_SQL}) l2
"""
TOUCHED_PARTITIONS_SQL = f"""
SELECT DISTINCT dt_refe FROM ({TRANSFORMED_TRIPS_SQL}) t WHERE delivery_id NOT IN {_EARLY}
"""
AUDIT_WRITTEN_ROWS_SQL = f"""
SELECT 1 AS step, count(*) AS batch_rows, count(*) AS table_rows FROM ({EARLY_SILVER_SQL}) e
UNION ALL
SELECT 2, (SELECT count(*) FROM ({LATE_SILVER_SQL}) l), (SELECT count(*) FROM ({SINK_REPLACE_PARTITIONS_SQL}) f)
"""


def _silver_batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    early, late = inputs.arrival_split(spark, data_dir, CUTOFF)
    return clean.to_silver(early.select(*_COLS)), clean.to_silver(late.select(*_COLS))


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_log written twice in overwrite mode to a new Parquet folder, then read back."""
    ws = tables.new_workspace(spark)
    trips = inputs.trip_log(spark, data_dir)
    path = ws.location("trip_log_copy")
    tables.write_parquet(trips, path, "overwrite")
    tables.write_parquet(trips, path, "overwrite")
    return files.read_parquet(spark, path)


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """A registered table grown with the save modes: create from the early batch, append the
    late batch, then 'ignore' and 'error' writes of the early batch change nothing."""
    ws = tables.new_workspace(spark)
    name, path = ws.table("trips"), ws.location("trips")
    early, late = inputs.arrival_split(spark, data_dir, CUTOFF)
    tables.write_table(early.select(*_COLS), name, path, "overwrite")
    tables.write_table(late.select(*_COLS), name, path, "append")
    tables.write_table(early.select(*_COLS), name, path, "ignore")
    try:
        tables.write_table(early.select(*_COLS), name, path, "error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("an 'error' write to an existing table must fail")
    return spark.table(name).select(*_COLS)


def _replace_days(spark: SparkSession, data_dir: str, drop_note_first: bool = False) -> tuple[DataFrame, list[tables.WriteAudit]]:
    ws = tables.new_workspace(spark)
    name, path = ws.table("silver"), ws.location("silver")
    early, late = _silver_batches(spark, data_dir)
    if drop_note_first:
        early = early.drop(labels.NOTE_COLUMN)
    audits = []
    for batch in (early, late):
        observed, obs = tables.observed(batch)
        tables.replace_partitions(spark, observed, name, path, ["dt_refe"])
        audits.append(tables.audit_write(spark, name, obs))
    return spark.table(name).select(*_COLS, "dt_refe"), audits


def sink_replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of the early batch, then the late batch replacing the days it holds; every
    other day is kept."""
    return _replace_days(spark, data_dir)[0]


def sink_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """As sink_replace_partitions, but the first batch lacks the note column: the second
    batch adds it and kept early rows read NULL there."""
    return _replace_days(spark, data_dir, drop_note_first=True)[0]


def audit_written_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write of sink_replace_partitions: rows in the batch and in the whole table after."""
    audits = _replace_days(spark, data_dir)[1]
    rows = [(i + 1, a.batch_rows, a.table_rows) for i, a in enumerate(audits)]
    return spark.createDataFrame(rows, "step int, batch_rows bigint, table_rows bigint")


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day partitions the late batch will replace, found before any row is dropped."""
    late = inputs.arrival_split(spark, data_dir, CUTOFF)[1].select(*_COLS)
    return tables.touched_partitions(clean.transform_chain(late, clean.silver_transforms()), ["dt_refe"])


def scan_table_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored by day at a location without a catalog name, read from the location."""
    ws = tables.new_workspace(spark)
    path = ws.location("silver_unregistered")
    tables.write_parquet(inputs.silver_trips(spark, data_dir), path, "overwrite", ["dt_refe"])
    return tables.read_table(spark, ws.table("silver_unregistered"), path, layers.SILVER_SCHEMA).select(*_COLS, "dt_refe")


SCAN_TABLE_BY_NAME_SQL = SILVER_TRIPS_SQL
SINK_TABLE_OVERWRITE_SQL = "SELECT * FROM trip_log"
SINK_PARTITIONED_SQL = SILVER_TRIPS_SQL
DROP_INCOMPLETE_ROWS_SQL = SILVER_TRIPS_SQL
PIPELINE_REFRESH_SQL = f"""
SELECT dt_refe, {measures_sql()}
FROM (SELECT *,
        CASE WHEN regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
             THEN CAST(trim(distancia) AS DECIMAL(28,10)) END AS dist,
        CASE WHEN regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
             THEN CAST(CAST(trim(distancia) AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) END AS units
      FROM ({SINK_REPLACE_PARTITIONS_SQL}) f) m
GROUP BY dt_refe
"""


def scan_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored and registered by name, read back through the catalog."""
    ws = tables.new_workspace(spark)
    name = ws.table("silver")
    tables.write_table(inputs.silver_trips(spark, data_dir), name, ws.location("silver"), "overwrite", ["dt_refe"])
    return tables.read_table(spark, name, "/nonexistent/location/is/not/used").select(*_COLS, "dt_refe")


def sink_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A registered table created from the early batch, then fully replaced by all of trip_log."""
    ws = tables.new_workspace(spark)
    name, path = ws.table("trips"), ws.location("trips")
    early, _ = inputs.arrival_split(spark, data_dir, CUTOFF)
    tables.write_table(early.select(*_COLS), name, path, "overwrite")
    tables.write_table(inputs.trip_log(spark, data_dir).select(*_COLS), name, path, "overwrite")
    return spark.table(name).select(*_COLS)


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver laid out by day at a location and registered; rows read back by name."""
    ws = tables.new_workspace(spark)
    name = ws.table("silver")
    tables.write_table(inputs.silver_trips(spark, data_dir), name, ws.location("silver"), "overwrite", ["dt_refe"])
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if partitions != ["dt_refe"]:
        raise RuntimeError(f"expected the table to be partitioned by dt_refe, found {partitions}")
    return spark.table(name).select(*_COLS, "dt_refe")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed trip rows without those lacking a day, a category or a distance."""
    return clean.drop_incomplete_rows(inputs.transformed_trips(spark, data_dir))


def pipeline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three jobs run for the early batch, then for the late batch, then the late batch
    again: the late batch replaces its days, earlier days survive, and the re-run changes
    nothing. Returns the final gold table."""
    lay = layers.Layers.in_workspace(tables.new_workspace(spark))
    early, late = inputs.arrival_split(spark, data_dir, CUTOFF)
    for batch in (early, late, late):
        layers.run_pipeline(spark, batch.select(*_COLS), lay)
    return layers.read_gold(spark, lay)
