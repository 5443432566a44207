"""Cleaning, data-quality and delivery-manifest queries.

Each function named after a query takes ``(spark, data_dir)`` and returns a DataFrame;
the ``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.functions import distance, labels
from tripline.operators import clean, explore, quality
from tripline.plans import inputs, layers
from tripline.plans.daily import SILVER_TRIPS_SQL
from tripline.sources import tables

_TRIP_COLS = ["delivery_id", *labels.TEXT_COLUMNS]

TRANSFORMED_TRIPS_SQL = r"""
SELECT delivery_id, data_inicio, data_fim, lower(categoria) AS categoria, local_inicio,
       local_fim, distancia, lower(proposito) AS proposito, observacao,
       CASE WHEN regexp_full_match(substr(data_inicio, 1, 10), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN strftime(try_strptime(substr(data_inicio, 1, 10), '%m-%d-%Y'), '%Y-%m-%d')
       END AS dt_refe
FROM trip_log
"""

DERIVE_DAY_KEY_SQL = f"SELECT DISTINCT data_inicio, dt_refe FROM ({TRANSFORMED_TRIPS_SQL}) t"
LOWERCASE_VALUES_SQL = """
SELECT DISTINCT 'categoria' AS "column", categoria AS raw, lower(categoria) AS value FROM trip_log
UNION ALL
SELECT DISTINCT 'proposito', proposito, lower(proposito) FROM trip_log
"""
TRANSFORM_CHAIN_SQL = TRANSFORMED_TRIPS_SQL
SILVER_CLEAN_SQL = SILVER_TRIPS_SQL
QUARANTINE_INCOMPLETE_ROWS_SQL = f"""
SELECT *, dt_refe IS NULL AS no_day, categoria IS NULL AS no_category, distancia IS NULL AS no_distance
FROM ({TRANSFORMED_TRIPS_SQL}) t
WHERE dt_refe IS NULL OR categoria IS NULL OR distancia IS NULL
"""
CHECK_NON_NULL_SQL = f"""
SELECT d.delivery_id,
       coalesce(bool_and(t.dt_refe IS NOT NULL AND t.categoria IS NOT NULL AND t.distancia IS NOT NULL), true) AS complete
FROM trip_delivery d LEFT JOIN ({TRANSFORMED_TRIPS_SQL}) t ON t.delivery_id = d.delivery_id
WHERE d.payload = 'rows'
GROUP BY d.delivery_id
"""
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT delivery_id, '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties FROM trip_log GROUP BY delivery_id"
    for c in labels.TEXT_COLUMNS
)
DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT delivery_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM (SELECT {', '.join(_TRIP_COLS)}, count(*) AS n FROM trip_log GROUP BY ALL) g
GROUP BY delivery_id HAVING sum(n) > count(*)
"""
DEDUPE_SILVER_TRIPS_SQL = f"SELECT *, count(*) AS copies FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL"
UNPARSEABLE_DISTANCE_REPORT_SQL = f"""
SELECT distancia, count(*) AS rows FROM ({SILVER_TRIPS_SQL}) s
WHERE NOT regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
GROUP BY distancia
"""
CATEGORY_LABEL_AUDIT_SQL = """
SELECT categoria, lower(categoria) AS lowered,
       CASE WHEN categoria IS NULL THEN 'dropped' WHEN lower(categoria) = 'negocio' THEN 'negocio'
            WHEN lower(categoria) = 'pessoal' THEN 'pessoal' ELSE 'total_only' END AS counted_as,
       count(*) AS rows
FROM trip_log GROUP BY categoria
"""
PURPOSE_LABEL_AUDIT_SQL = """
SELECT proposito, lower(proposito) AS lowered,
       CASE WHEN proposito IS NULL THEN 'not_declared' WHEN lower(proposito) = 'reunião' THEN 'meeting'
            ELSE 'other_declared' END AS counted_as,
       count(*) AS rows
FROM trip_log GROUP BY proposito
"""
DISTINCT_VALUES_SQL = f"SELECT DISTINCT categoria FROM ({SILVER_TRIPS_SQL}) s"
CATEGORY_PURPOSE_CROSSTAB_SQL = f"SELECT categoria, proposito, count(*) AS trips FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL"
SILVER_PARTITION_SIZES_SQL = f"""
SELECT dt_refe, rows, rows / sum(rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, dt_refe) AS INT) AS rank
FROM (SELECT dt_refe, count(*) AS rows FROM ({SILVER_TRIPS_SQL}) s GROUP BY dt_refe) d
"""
LATE_DELIVERY_REPORT_SQL = """
SELECT delivery_id, logbook, period_end, delivered_at,
       epoch(delivered_at - (period_end + INTERVAL 1 DAY)) / 3600.0 AS lag_hours
FROM trip_delivery
WHERE epoch(delivered_at - (period_end + INTERVAL 1 DAY)) / 3600.0 > 168
"""
OUT_OF_PERIOD_TRIPS_SQL = f"""
SELECT s.delivery_id, count(*) AS trips,
       count(*) FILTER (WHERE CAST(s.dt_refe AS DATE) < d.period_start) AS before,
       count(*) FILTER (WHERE CAST(s.dt_refe AS DATE) > d.period_end) AS after
FROM ({SILVER_TRIPS_SQL}) s JOIN trip_delivery d ON d.delivery_id = s.delivery_id
GROUP BY s.delivery_id
"""
DELIVERY_RECONCILIATION_SQL = """
WITH received AS (
  SELECT d.delivery_id,
         CASE WHEN d.payload = 'rows' THEN (SELECT count(*) FROM trip_log t WHERE t.delivery_id = d.delivery_id)
              ELSE (SELECT count(*) FROM delivery_lines l WHERE l.delivery_id = d.delivery_id AND l.line_no > 1 AND l.line <> '')
         END AS received
  FROM trip_delivery d)
SELECT d.delivery_id, d.payload, d.declared_rows, r.received,
       r.received - d.declared_rows AS diff,
       CASE WHEN d.declared_rows IS NULL THEN 'undeclared' WHEN r.received = d.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM trip_delivery d JOIN received r USING (delivery_id)
"""
SCAN_PARQUET_SQL = "SELECT * FROM trip_delivery"
RESEND_DIFF_SQL = f"""
WITH ordered AS (
  SELECT delivery_id, payload,
         lag(delivery_id) OVER (PARTITION BY logbook, file_name ORDER BY delivered_at, delivery_id) AS previous_id
  FROM trip_delivery),
pairs AS (SELECT delivery_id, previous_id FROM ordered WHERE payload = 'rows' AND previous_id IS NOT NULL),
sides AS (
  SELECT p.delivery_id AS pair, 1 AS cur, 0 AS prev, {', '.join('t.' + c for c in labels.TEXT_COLUMNS)}
  FROM pairs p JOIN trip_log t ON t.delivery_id = p.delivery_id
  UNION ALL
  SELECT p.delivery_id, 0, 1, {', '.join('t.' + c for c in labels.TEXT_COLUMNS)}
  FROM pairs p JOIN trip_log t ON t.delivery_id = p.previous_id),
counted AS (
  SELECT pair, sum(cur) AS c, sum(prev) AS q FROM sides GROUP BY pair, {', '.join(labels.TEXT_COLUMNS)})
SELECT p.delivery_id, p.previous_id,
       CAST(coalesce(sum(least(c, q)), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(greatest(q - c, 0)), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(greatest(c - q, 0)), 0) AS BIGINT) AS added
FROM pairs p LEFT JOIN counted ON counted.pair = p.delivery_id
GROUP BY p.delivery_id, p.previous_id
"""


# ---------------------------------------------------------------------------------------
# Transforms
# ---------------------------------------------------------------------------------------

def derive_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct start text with its 'yyyy-MM-dd' day key (NULL when not a real date)."""
    starts = inputs.trip_log(spark, data_dir).select("data_inicio").distinct()
    return starts.transform(clean.derive_day_key("data_inicio", "dt_refe"))


def lowercase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw category and purpose with its lower-case value."""
    trips = inputs.trip_log(spark, data_dir)
    pairs = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("categoria").alias("column"), F.col("categoria").alias("raw")),
                F.struct(F.lit("proposito").alias("column"), F.col("proposito").alias("raw")),
            )
        ).alias("p")
    ).select("p.column", "p.raw").distinct()
    return pairs.withColumn("value", labels.lower_label("raw"))


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip_log row after day key and lower case, no row dropped."""
    return inputs.transformed_trips(spark, data_dir)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored silver layer after bronze and silver have run over all of trip_log."""
    ws = tables.new_workspace(spark)
    lay = layers.Layers.in_workspace(ws)
    layers.ingest_rows(spark, inputs.trip_log(spark, data_dir), lay)
    layers.silver_clean(spark, lay)
    return layers.read_silver(spark, lay).select(*_TRIP_COLS, "dt_refe")


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows silver drops, with the reason flags, written to their own table."""
    ws = tables.new_workspace(spark)
    rejected = clean.flag_incomplete_rows(inputs.transformed_trips(spark, data_dir))
    tables.write_table(rejected, ws.table("quarantine"), ws.location("quarantine"), "overwrite")
    return spark.table(ws.table("quarantine"))


def check_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed delivery: true when none of its transformed rows lacks a day, category or
    distance (a delivery without rows is complete)."""
    manifest = inputs.trip_delivery(spark, data_dir).where(F.col("payload") == "rows").select("delivery_id")
    per = quality.complete_by(inputs.transformed_trips(spark, data_dir), "delivery_id", labels.SILVER_REQUIRED)
    return manifest.join(per, "delivery_id", "left").select(
        "delivery_id", F.coalesce(F.col("complete"), F.lit(True)).alias("complete")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and text column: rows, NULLs and exact empty strings."""
    return quality.null_profile(inputs.trip_log(spark, data_dir), "delivery_id", labels.TEXT_COLUMNS)


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery with repeated rows: rows, distinct rows and copies."""
    return quality.duplicate_report(inputs.trip_log(spark, data_dir), "delivery_id", _TRIP_COLS)


def dedupe_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct silver rows with how many times each came."""
    return quality.copy_counts(inputs.silver_trips(spark, data_dir), [*_TRIP_COLS, "dt_refe"])


def unparseable_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance texts kept in silver that give no number, with their counts."""
    silver = inputs.silver_trips(spark, data_dir)
    return silver.where(~distance.is_number_text("distancia")).groupBy("distancia").agg(
        F.count(F.lit(1)).alias("rows")
    )


def category_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw category spelling is counted by the daily summary."""
    lowered = labels.lower_label("categoria")
    counted = (
        F.when(F.col("categoria").isNull(), "dropped")
        .when(lowered == labels.BUSINESS, labels.BUSINESS)
        .when(lowered == labels.PERSONAL, labels.PERSONAL)
        .otherwise("total_only")
    )
    per = inputs.trip_log(spark, data_dir).groupBy("categoria").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("categoria", lowered.alias("lowered"), counted.alias("counted_as"), "rows")


def purpose_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw purpose spelling is counted: meeting, other declared or not declared."""
    lowered = labels.lower_label("proposito")
    counted = (
        F.when(F.col("proposito").isNull(), "not_declared")
        .when(lowered == labels.MEETING, "meeting")
        .otherwise("other_declared")
    )
    per = inputs.trip_log(spark, data_dir).groupBy("proposito").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("proposito", lowered.alias("lowered"), counted.alias("counted_as"), "rows")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category labels in silver."""
    return explore.distinct_values(inputs.silver_trips(spark, data_dir), "categoria")


def category_purpose_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips by category and purpose label (NULL purpose is its own value)."""
    return inputs.silver_trips(spark, data_dir).groupBy("categoria", "proposito").agg(
        F.count(F.lit(1)).alias("trips")
    )


def silver_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per silver day, share of all rows and rank by size.

    The per-day counts are one row per calendar day, so ranking them in one window is
    bounded by the calendar, not by the data volume.
    """
    per_day = inputs.silver_trips(spark, data_dir).groupBy("dt_refe").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("rows").desc(), F.col("dt_refe").asc())
    return per_day.select(
        "dt_refe",
        "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


# ---------------------------------------------------------------------------------------
# Delivery manifest
# ---------------------------------------------------------------------------------------

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest with its stored schema and values."""
    from tripline.sources import files

    return files.read_parquet(spark, inputs.table_path(data_dir, "trip_delivery"))


def late_delivery_report(spark: SparkSession, data_dir: str, max_hours: float = 168.0) -> DataFrame:
    """Deliveries that arrived more than ``max_hours`` after the day following their period."""
    manifest = inputs.trip_delivery(spark, data_dir)
    due = F.date_add("period_end", 1).cast("timestamp_ntz")
    lag_hours = F.timestamp_diff("MICROSECOND", due, F.col("delivered_at")) / F.lit(3_600_000_000.0)
    return manifest.select(
        "delivery_id", "logbook", "period_end", "delivered_at", lag_hours.alias("lag_hours")
    ).where(F.col("lag_hours") > max_hours)


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: silver trips, and those dated before or after its declared period."""
    manifest = inputs.trip_delivery(spark, data_dir).select("delivery_id", "period_start", "period_end")
    silver = inputs.silver_trips(spark, data_dir).select("delivery_id", F.to_date("dt_refe").alias("_day"))
    joined = silver.join(manifest, "delivery_id", "inner")
    return joined.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_day") < F.col("period_start")).alias("before"),
        F.count_if(F.col("_day") > F.col("period_end")).alias("after"),
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus received trips per delivery, parsed and raw files alike."""
    manifest = inputs.trip_delivery(spark, data_dir)
    parsed = inputs.trip_log(spark, data_dir).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_rows"))
    raw = (
        inputs.delivery_lines(spark, data_dir)
        .where((F.col("line_no") > 1) & (F.col("line") != ""))
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    joined = manifest.join(parsed, "delivery_id", "left").join(raw, "delivery_id", "left")
    received = F.when(F.col("payload") == "rows", F.coalesce("_rows", F.lit(0))).otherwise(F.coalesce("_lines", F.lit(0)))
    diff = F.col("received") - F.col("declared_rows")
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared").when(F.col("diff") == 0, "match").otherwise("mismatch")
    )
    return (
        joined.select("delivery_id", "payload", "declared_rows", received.cast("bigint").alias("received"))
        .withColumn("diff", diff.cast("bigint"))
        .withColumn("status", status)
    )


def resend_pairs(manifest: DataFrame) -> DataFrame:
    """Parsed deliveries that re-send a file: ``(delivery_id, previous_id)``, the previous
    being the latest earlier delivery with the same logbook and file name.

    The window is over the manifest (one row per file), partitioned by logbook and name.
    """
    w = Window.partitionBy("logbook", "file_name").orderBy("delivered_at", "delivery_id")
    ordered = manifest.select("delivery_id", "payload", F.lag("delivery_id").over(w).alias("previous_id"))
    return ordered.where((F.col("payload") == "rows") & F.col("previous_id").isNotNull()).select(
        "delivery_id", "previous_id"
    )


def resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each re-sent file: rows kept, removed and added against the copy it replaces,
    compared as multisets over the eight text columns."""
    pairs = resend_pairs(inputs.trip_delivery(spark, data_dir))
    trips = inputs.trip_log(spark, data_dir)
    cur = trips.join(pairs.select("delivery_id"), "delivery_id", "inner").select(
        F.col("delivery_id").alias("_pair"), F.lit(1).alias("_cur"), F.lit(0).alias("_prev"), *labels.TEXT_COLUMNS
    )
    prev = trips.join(pairs.withColumnRenamed("delivery_id", "_pair").withColumnRenamed("previous_id", "delivery_id"),
                      "delivery_id", "inner").select(
        F.col("_pair"), F.lit(0).alias("_cur"), F.lit(1).alias("_prev"), *labels.TEXT_COLUMNS
    )
    counted = cur.unionByName(prev).groupBy("_pair", *labels.TEXT_COLUMNS).agg(
        F.sum("_cur").alias("c"), F.sum("_prev").alias("q")
    )
    per_pair = counted.groupBy("_pair").agg(
        F.sum(F.least("c", "q")).alias("kept"),
        F.sum(F.greatest(F.col("q") - F.col("c"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("c") - F.col("q"), F.lit(0))).alias("added"),
    )
    out = pairs.join(per_pair.withColumnRenamed("_pair", "delivery_id"), "delivery_id", "left")
    return out.select(
        "delivery_id",
        "previous_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("kept", "removed", "added")],
    )

