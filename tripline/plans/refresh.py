"""Delivery-by-delivery refresh of bronze, silver and gold, restartable at any point.

Rule: deliveries are applied in arrival order ``(delivered_at, delivery_id)``; each one
replaces, in silver, every (logbook, day) pair present in its clean rows, and the gold days
it touches are recomputed from all of silver.

Applying N deliveries one at a time would run N sets of Spark jobs. Because a delivery
replaces a pair outright, the final content of a pair after any sequence of deliveries is
the clean rows of the *last* delivery in that sequence that holds the pair. So the refresh
applies deliveries in steps (all pending deliveries that arrived in one calendar period,
in period order, or all at once) and, inside a step, keeps for each pair only the rows of its latest
delivery: one aggregation (latest delivery per pair, folded map-side) and one semi-join.
The result equals the one-at-a-time application for any step size; ``period='delivery'``
gives one delivery per step.

Each step runs four stages and records them durably:

1. bronze   - the rows of the step's latest delivery fully replace the bronze table;
2. silver   - the step's winning rows replace their (logbook, day) pairs;
3. gold     - the touched days are summarized from all of silver and replace their gold rows;
4. journal  - the step's deliveries are appended to the journal table as applied.

If there are several steps, the pending deliveries' rows are first stored once, by step, so each
step reads only its own; that copy is removed when the run ends. By default one step takes all
pending deliveries, so each vehicle-day is written once and each gold day is computed once, however
many deliveries wait. Shorter periods lose less work when a run over a long backlog is cut short.

A restart skips journaled deliveries and re-runs every other one. Other rows in the partitions
that a step writes are stored beside silver until the step is journaled, so wherever a run is
cut short, even in the middle of a write, running the step again restores them: no delivery
counts twice and none is lost. Files that
fail the required-column check are journaled as rejected, with the columns they miss, and
change nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import labels
from tripline.operators import clean
from tripline.plans import layers, vehicle_days
from tripline.sources import tables

log = logging.getLogger(__name__)

PAIR = vehicle_days.PAIR
PERIODS = ("delivery", "day", "week", "month", "year", "all")
StopHook = Callable[[str, str], None]


@dataclass(frozen=True)
class RefreshLayers:
    bronze: layers.Layer
    silver: layers.Layer
    gold: layers.Layer
    journal: layers.Layer

    @staticmethod
    def in_workspace(ws: tables.Workspace) -> RefreshLayers:
        return RefreshLayers(
            bronze=layers.Layer(ws.table("bronze"), ws.location("bronze")),
            silver=layers.Layer(ws.table("silver"), ws.location("silver"), vehicle_days.STORED_BY),
            gold=layers.Layer(ws.table("gold"), ws.location("gold"), ("dt_refe",)),
            journal=layers.Layer(ws.table("journal"), ws.location("journal")),
        )

    def as_layers(self) -> layers.Layers:
        return layers.Layers(self.bronze, self.silver, self.gold)


@dataclass(frozen=True)
class RefreshInput:
    """The delivery manifest plus where each delivery's rows are.

    ``rows``: already-split trip rows (delivery_id plus text columns) of 'rows' deliveries;
    ``lines``: raw lines ``(delivery_id, line_no, line)`` of 'text' deliveries. Either may
    be None when no delivery of that kind exists.
    """

    manifest: DataFrame
    rows: DataFrame | None = None
    lines: DataFrame | None = None


def deliveries_per_pair(clean_rows: DataFrame) -> DataFrame:
    """Each delivery with the (day, logbook) pairs that it has rows for, once each."""
    return clean_rows.select(*PAIR, "delivered_at", "delivery_id").distinct()


def latest_per_pair(clean_rows: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Rows of the latest delivery, by ``(delivered_at, delivery_id)``, of each (day, logbook).

    The deliveries of each pair are found by hashing (folded in each task, so a hot pair
    costs nothing extra), the latest of them is picked, and the rows are then kept with a
    semi-join on the pair and the winning delivery. ``deliveries`` is
    ``deliveries_per_pair(clean_rows)``, for callers that have stored it.
    """
    order = F.struct("delivered_at", "delivery_id")
    if deliveries is None:
        deliveries = deliveries_per_pair(clean_rows)
    winners = deliveries.groupBy(*PAIR).agg(F.max(order).alias("_w")).select(
        *PAIR, F.col("_w.delivery_id").alias("delivery_id")
    )
    return clean_rows.join(winners, [*PAIR, "delivery_id"], "left_semi")


def final_silver(inp: RefreshInput) -> DataFrame:
    """Silver after all deliveries are applied, with the logbook, computed in one pass
    (no stored tables): the set-based form of the refresh rule."""
    return latest_per_pair(clean_rows(inp, raw_rows(inp, inp.manifest)[0])).drop("delivered_at")


def clean_rows(inp: RefreshInput, raw: DataFrame) -> DataFrame:
    """Silver rows of ``raw`` with the logbook and arrival time of the delivery they came in."""
    arrivals = inp.manifest.select("delivery_id", "logbook", "delivered_at")
    return clean.to_silver(raw).join(arrivals, "delivery_id", "inner")


def raw_rows(inp: RefreshInput, step: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Raw rows of the deliveries in ``step`` and, for text deliveries, the rejected files."""
    parts = []
    rejected = None
    if inp.rows is not None:
        rows_ids = step.where(F.col("payload") == "rows").select("delivery_id")
        parts.append(inp.rows.join(rows_ids, "delivery_id", "left_semi").select("delivery_id", *labels.TEXT_COLUMNS))
    if inp.lines is not None:
        text_ids = step.where(F.col("payload") == "text").select("delivery_id")
        step_lines = inp.lines.join(text_ids, "delivery_id", "left_semi")
        records, rejected = layers.delivered_records(step_lines)
        parts.append(records)
    if not parts:
        raise ValueError("a refresh needs parsed rows, raw lines or both")
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    return raw, rejected


def _step_column(period: str) -> F.Column:
    if period == "delivery":
        return F.format_string("%s/%020d", F.date_format("delivered_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.col("delivery_id"))
    if period == "all":
        return F.lit("all")
    return F.date_format(F.date_trunc(period, "delivered_at"), "yyyy-MM-dd")


def _applied(spark: SparkSession, lay: RefreshLayers) -> DataFrame | None:
    if spark.catalog.tableExists(lay.journal.name):
        return spark.table(lay.journal.name).select("delivery_id")
    return None


def refresh(
    spark: SparkSession,
    inp: RefreshInput,
    lay: RefreshLayers,
    period: str = "all",
    stop: StopHook | None = None,
) -> DataFrame:
    """Apply every delivery not yet journaled, in arrival order; returns the gold table.

    ``period`` sets how many deliveries one step applies: those that arrived in the same
    'day', 'week', 'month' or 'year', one 'delivery' at a time, or 'all' at once. ``stop``
    is called as ``stop(stage, step)`` after each stage; raising there interrupts the run
    the way a lost driver would.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    manifest = inp.manifest.select("delivery_id", "logbook", "delivered_at", "payload")
    applied = _applied(spark, lay)
    pending = manifest if applied is None else manifest.join(applied, "delivery_id", "left_anti")
    pending = pending.withColumn("_step", _step_column(period))
    # One row per step (a calendar period): the driver loops over periods, never over data.
    steps = [r["_step"] for r in pending.select("_step").distinct().orderBy("_step").collect()]
    if steps:
        with tables.scratch_folder(spark, "refresh") as scratch:
            staged, rejected = _staged(inp, pending, scratch, store=len(steps) > 1)
            for step_key in steps:
                own = F.col("_step") == step_key
                _apply_step(spark, inp, staged.where(own).drop("_step"), rejected, lay, pending.where(own).drop("_step"), step_key, scratch, stop)
    return layers.read_gold(spark, lay.as_layers())


def _staged(inp: RefreshInput, pending: DataFrame, scratch: str, store: bool) -> tuple[DataFrame, DataFrame | None]:
    """Raw rows of all pending deliveries with their step, stored by it if asked, and the rejected files."""
    spark = pending.sparkSession
    raw, rejected = raw_rows(inp, pending)
    with_step = raw.join(pending.select("delivery_id", "_step"), "delivery_id")
    if rejected is not None:
        rejected.write.parquet(f"{scratch}/rejected")
        rejected = spark.read.schema(rejected.schema).parquet(f"{scratch}/rejected")
    if store:
        with_step.hint("rebalance", "_step").write.partitionBy("_step").parquet(f"{scratch}/raw")
        with_step = spark.read.schema(with_step.schema).parquet(f"{scratch}/raw")
    return with_step, rejected


def _apply_step(
    spark: SparkSession,
    inp: RefreshInput,
    raw: DataFrame,
    rejected: DataFrame | None,
    lay: RefreshLayers,
    step: DataFrame,
    step_key: str,
    scratch: str,
    stop: StopHook | None,
) -> None:
    lay3 = lay.as_layers()

    # 1. bronze: the rows of the latest delivery that was not rejected replace the table.
    accepted = step if rejected is None else step.join(rejected, "delivery_id", "left_anti")
    latest = accepted.orderBy(F.desc("delivered_at"), F.desc("delivery_id")).select("delivery_id").first()
    # Its id is a literal, so that files without it are skipped.
    own = F.lit(False) if latest is None else F.col("delivery_id") == latest["delivery_id"]
    tables.write_table(raw.where(own), lay.bronze.name, lay.bronze.path, "overwrite")
    if stop:
        stop("bronze", step_key)

    # 2. silver: winning rows of each touched (logbook, day) pair replace that pair. Which deliveries
    # hold a pair takes few columns to find and is stored; whole rows are cleaned once, as they are written.
    rows = clean_rows(inp, raw)
    held = deliveries_per_pair(rows)
    path = f"{scratch}/pairs-{step_key.replace(':', '').replace('/', '-').replace(' ', '-')}"
    held.write.parquet(path)
    held = spark.read.schema(held.schema).parquet(path)
    winners = latest_per_pair(rows, held).drop("delivered_at")
    # The touched days are one value per calendar day, so they are collected and used as a
    # literal filter that prunes the partitions read below.
    days = sorted(r["dt_refe"] for r in held.select("dt_refe").distinct().collect())
    vehicle_days.replace(spark, winners, lay.silver.name, lay.silver.path, settled=False, pairs=held)
    if stop:
        stop("silver", step_key)

    # 3. gold: the touched days, from all of silver.
    gold = layers.daily_summary(layers.read_silver(spark, lay3).where(F.col("dt_refe").isin(days)))
    tables.replace_partitions(spark, gold, lay.gold.name, lay.gold.path, lay.gold.partition_by)
    if stop:
        stop("gold", step_key)

    # 4. journal: the step's deliveries are now applied (rejected files included).
    status = F.lit("applied")
    if rejected is not None:
        entries = step.join(rejected.select("delivery_id", F.col("missing").cast("string")), "delivery_id", "left")
        status = F.when(F.col("missing").isNotNull(), F.lit("rejected")).otherwise(F.lit("applied"))
    else:
        entries = step.withColumn("missing", F.lit(None).cast("string"))
    journal = entries.select("delivery_id", F.lit(step_key).alias("step"), status.alias("status"), "missing")
    mode = "append" if spark.catalog.tableExists(lay.journal.name) else "overwrite"
    tables.write_table(journal, lay.journal.name, lay.journal.path, mode)
    vehicle_days.settle(spark, lay.silver.name, lay.silver.path, write=False)
    if stop:
        stop("journal", step_key)
    log.info("refresh step %s applied", step_key)


def rejected_files(spark: SparkSession, lay: RefreshLayers) -> DataFrame:
    """Deliveries the refresh rejected, with the required columns their files miss."""
    return spark.table(lay.journal.name).where(F.col("status") == "rejected").select("delivery_id", "step", "missing")
