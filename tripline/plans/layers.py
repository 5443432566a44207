"""The three batch jobs of the trip pipeline: bronze ingest, silver clean, gold summary.

Each job reads its input layer by name (falling back to the layer's location), writes its
output layer, and audits the whole stored table afterwards. Layers communicate only
through stored tables, so any job can be re-run on its own.

    delivered files / raw rows ──► bronze (text, lower-case names; fully replaced)
                               ──► silver (day key, lower-case labels, incomplete rows
                                           dropped; the batch's days replaced)
                               ──► gold   (one summary row per day; touched days replaced)
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripline.functions import labels
from tripline.functions.measures import summarize
from tripline.operators import clean, delimited, quality
from tripline.plans import merged
from tripline.sources import files, tables

log = logging.getLogger(__name__)

BRONZE_SCHEMA = StructType(
    [StructField("delivery_id", LongType())]
    + [StructField(c, StringType()) for c in labels.TEXT_COLUMNS]
)
SILVER_SCHEMA = StructType(BRONZE_SCHEMA.fields + [StructField("dt_refe", StringType())])
GOLD_DDL = (
    "qt_corr int, qt_corr_neg int, qt_corr_pess int, vl_max_dist decimal(17,2), "
    "vl_min_dist decimal(17,2), vl_avg_dist decimal(17,2), qt_corr_reuni int, "
    "qt_corr_nao_reuni int, dt_refe string"
)
GOLD_COLUMNS = ["dt_refe", "qt_corr", "qt_corr_neg", "qt_corr_pess", "vl_max_dist", "vl_min_dist",
                "vl_avg_dist", "qt_corr_reuni", "qt_corr_nao_reuni"]
DAY = "dt_refe"


@dataclass(frozen=True)
class Layer:
    """A stored layer: catalog name, location and partition columns."""

    name: str
    path: str
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layers:
    bronze: Layer
    silver: Layer
    gold: Layer

    @staticmethod
    def in_workspace(ws: tables.Workspace, silver_partitions: Sequence[str] = (DAY,)) -> Layers:
        return Layers(
            bronze=Layer(ws.table("bronze"), ws.location("bronze")),
            silver=Layer(ws.table("silver"), ws.location("silver"), tuple(silver_partitions)),
            gold=Layer(ws.table("gold"), ws.location("gold"), (DAY,)),
        )


@dataclass
class BronzeResult:
    audit: tables.WriteAudit
    rejected: DataFrame


# ---------------------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------------------

def delivered_records(lines: DataFrame, required: Sequence[str] = labels.REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Parse delivered lines into bronze records and a report of rejected files.

    Returns ``(records, rejected)``: records of files whose lower-cased header holds every
    ``required`` column, as delivery_id plus the eight text columns and any other named column
    that those files hold; and one row per other file with the ``missing`` required names
    and ``extra`` unknown names. The headers are checkpointed, so files are not read for
    them again.
    """
    tables.ensure_checkpoint_dir(lines.sparkSession)
    headers = delimited.file_headers(lines).checkpoint()
    ok = quality.has_required(F.col("columns"), required)
    accepted = headers.where(ok)
    rejected = headers.where(~ok).select(
        "delivery_id",
        quality.missing_required(F.col("columns"), required).alias("missing"),
        quality.extra_columns(F.col("columns")).alias("extra"),
    )
    width = delimited.header_width(headers)
    names = accepted.select(F.explode(quality.extra_columns(F.col("columns"))).alias("name")).distinct()
    extra = sorted(r["name"] for r in names.where(~F.col("name").isin("", "delivery_id", DAY)).collect())
    records = delimited.parse_records(lines, accepted, [*labels.TEXT_COLUMNS, *extra], width=width)
    return records, rejected


def ingest_lines(spark: SparkSession, lines: DataFrame, layers: Layers) -> BronzeResult:
    """Bronze from delivered lines: parse, reject files lacking required columns, fully
    overwrite the bronze table, audit it. Rejected files are stored beside it, in the table
    ``<bronze>_rejected``, with the columns that each one lacks."""
    records, rejected = delivered_records(lines)
    name = f"{layers.bronze.name}_rejected"
    tables.write_table(rejected, name, f"{layers.bronze.path}_rejected", "overwrite")
    rejected = spark.table(name)
    batch, obs = tables.observed(records, "bronze")
    tables.write_table(batch, layers.bronze.name, layers.bronze.path, "overwrite")
    audit = tables.audit_write(spark, layers.bronze.name, obs)
    log.info("bronze %s: %d rows written, %d rows stored; rejected files are in %s", audit.table, audit.batch_rows, audit.table_rows, name)
    return BronzeResult(audit, rejected)


def ingest_rejected(spark: SparkSession, lines: DataFrame, layers: Layers, required: Sequence[str]) -> DataFrame:
    """Add to bronze the files that it rejected but that hold the shorter list of ``required``
    columns; returns the files that still stay out, with the columns that each one lacks.

    ``lines`` are those bronze was ingested from. Columns new to bronze are added to it, and rows
    loaded earlier read NULL there. A file that bronze holds already isn't added again, so a run
    that was cut short can be repeated.
    """
    name = f"{layers.bronze.name}_rejected"
    loaded = spark.table(layers.bronze.name).select("delivery_id").distinct()
    waiting = lines.join(spark.table(name), "delivery_id", "left_semi")
    records, rejected = delivered_records(waiting, required)
    tables.append_rows(spark, records.join(loaded, "delivery_id", "left_anti"), layers.bronze.name)
    tables.write_table(rejected, name, f"{layers.bronze.path}_rejected", "overwrite")
    return spark.table(name)


def ingest_files(spark: SparkSession, path: str, layers: Layers) -> BronzeResult:
    """Bronze from a folder of delivered ';'-separated files, each bound by its own header."""
    return ingest_lines(spark, files.read_delivered_lines(spark, path), layers)


def ingest_rows(spark: SparkSession, raw: DataFrame, layers: Layers) -> tables.WriteAudit:
    """Bronze from rows already split into named text columns (names are lower-cased and
    the required columns checked first; a missing one raises and nothing is written)."""
    rows = quality.require_columns(clean.normalize_headers(raw), labels.REQUIRED_COLUMNS, "bronze batch")
    batch, obs = tables.observed(rows, "bronze")
    tables.write_table(batch, layers.bronze.name, layers.bronze.path, "overwrite")
    audit = tables.audit_write(spark, layers.bronze.name, obs)
    log.info("bronze %s: %d rows written, %d rows stored", audit.table, audit.batch_rows, audit.table_rows)
    return audit


# ---------------------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------------------

def read_bronze(spark: SparkSession, layers: Layers) -> DataFrame:
    return tables.read_table(spark, layers.bronze.name, layers.bronze.path, BRONZE_SCHEMA)


def read_silver(spark: SparkSession, layers: Layers) -> DataFrame:
    """Silver as a whole, whether or not its files have been merged."""
    if spark.catalog.tableExists(layers.silver.name):
        return merged.current_rows(spark, layers.silver.name)
    return tables.read_table(spark, layers.silver.name, layers.silver.path, SILVER_SCHEMA)


def read_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    return tables.read_table(spark, layers.gold.name, layers.gold.path, GOLD_DDL).select(*GOLD_COLUMNS)


@dataclass(frozen=True)
class SilverCounts:
    """Rows read from bronze and rows written to silver by one silver run."""

    table: str
    read_rows: int
    written_rows: int


def silver_clean(spark: SparkSession, layers: Layers, transforms: Sequence[clean.Transform] | None = None) -> SilverCounts:
    """Silver from bronze: day key, lower-case labels, incomplete rows dropped; the days in
    the batch replace their stored partitions and every other day is kept. ``transforms``
    takes the place of the standard chain, to add steps of your own.

    The input and output row counts are observed during the write itself and logged, so no
    extra pass over either table is needed.
    """
    bronze, obs_in = tables.observed(read_bronze(spark, layers), "silver-in")
    silver, obs_out = tables.observed(clean.to_silver(bronze, transforms=transforms), "silver-out")
    tables.replace_partitions(spark, silver, layers.silver.name, layers.silver.path, layers.silver.partition_by)
    counts = SilverCounts(layers.silver.name, tables.observed_rows(obs_in), tables.observed_rows(obs_out))
    log.info("silver %s: %d rows read, %d rows written", counts.table, counts.read_rows, counts.written_rows)
    return counts


# ---------------------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------------------

def daily_summary(silver: DataFrame, ordering: str = "numeric", **accepted) -> DataFrame:
    """One summary row per day of the given silver rows.

    ``business``, ``personal`` and ``meeting`` set which labels count as such.
    """
    return summarize(silver, [DAY], ordering=ordering, **accepted).select(*GOLD_COLUMNS)


def gold_from_silver(
    spark: SparkSession,
    layers: Layers,
    days: tuple[str, str] | None = None,
    ordering: str = "numeric",
    **accepted,
) -> tables.WriteAudit:
    """Gold from silver: summarize, then replace the gold days present in the result.

    ``days=(first, last)`` limits the job to that inclusive range: only those silver day
    partitions are read (partition pruning) and only those gold days are replaced.
    """
    silver = read_silver(spark, layers)
    if days is not None:
        silver = silver.where(F.col(DAY).between(days[0], days[1]))
    gold, obs = tables.observed(daily_summary(silver, ordering, **accepted), "gold")
    tables.replace_partitions(spark, gold, layers.gold.name, layers.gold.path, layers.gold.partition_by)
    audit = tables.audit_write(spark, layers.gold.name, obs)
    if audit.table_rows > audit.batch_rows:
        stored = read_gold(spark, layers).select(DAY)
        if days is not None:
            stored = stored.where(F.col(DAY).between(days[0], days[1]))
        emptied = _days(stored.join(silver.select(DAY).distinct(), DAY, "left_anti"))
        tables.drop_partitions(spark, layers.gold.name, [{DAY: day} for day in emptied])
    log.info("gold %s: %d days written, %d days stored", audit.table, audit.batch_rows, audit.table_rows)
    return audit


def _days(df: DataFrame) -> list[str]:
    """The day keys of ``df``: one value for each calendar day at most."""
    return sorted(r[DAY] for r in df.select(DAY).distinct().collect())


def correct_gold(spark: SparkSession, layers: Layers, changed: Sequence[str] = ()) -> list[str]:
    """Recompute the ``changed`` gold days and those whose number of trips isn't that of silver;
    returns all these days.

    For use after rows were added to silver or removed from it. Days left without silver rows
    leave gold. It goes by what the tables hold, so a run that was cut short is made good by
    the next.
    """
    silver = read_silver(spark, layers)
    counts = silver.groupBy(DAY).agg(F.count(F.lit(1)).alias("trips"))
    both = counts.join(read_gold(spark, layers).select(DAY, "qt_corr"), DAY, "full")
    stale = both.where(~F.col("trips").eqNullSafe(F.col("qt_corr")) | F.col(DAY).isin(list(changed))).select(DAY, F.col("trips").isNull().alias("gone")).collect()
    filled = sorted(r[DAY] for r in stale if not r["gone"])
    if filled:
        gold = daily_summary(silver.where(F.col(DAY).isin(filled)))
        tables.replace_partitions(spark, gold, layers.gold.name, layers.gold.path, layers.gold.partition_by)
    tables.drop_partitions(spark, layers.gold.name, [{DAY: r[DAY]} for r in stale if r["gone"]])
    return sorted(r[DAY] for r in stale)


def run_pipeline(spark: SparkSession, raw: DataFrame, layers: Layers) -> list:
    """Bronze, silver and gold in order for one batch of raw rows; stops at the first error."""
    return [ingest_rows(spark, raw, layers), silver_clean(spark, layers), gold_from_silver(spark, layers)]
