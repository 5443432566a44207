"""Daily summary jobs and the queries answered from the daily table.

Every function named after a query takes ``(spark, data_dir)``, where ``data_dir`` holds
the delivery tables, and returns a DataFrame. Jobs that the pipeline stores (silver, gold)
run through the stored layers in a fresh workspace under the shared checkpoint folder;
read-only reports compute silver lazily and let Catalyst fuse the cleaning into the
aggregation.

The ``*_SQL`` constants state, in DuckDB SQL over the same tables registered as views,
what each query returns; the tests compare the Spark result with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.functions.measures import summarize
from tripline.operators import clean, explore
from tripline.plans import inputs, layers
from tripline.sources import tables

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Silver rows of trip_log, then the daily measures.
# ---------------------------------------------------------------------------------------

SILVER_TRIPS_SQL = r"""
WITH chain AS (
  SELECT delivery_id, data_inicio, data_fim, lower(categoria) AS categoria, local_inicio,
         local_fim, distancia, lower(proposito) AS proposito, observacao,
         CASE WHEN regexp_full_match(substr(data_inicio, 1, 10), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN strftime(try_strptime(substr(data_inicio, 1, 10), '%m-%d-%Y'), '%Y-%m-%d')
         END AS dt_refe
  FROM trip_log)
SELECT * FROM chain WHERE dt_refe IS NOT NULL AND categoria IS NOT NULL AND distancia IS NOT NULL
"""

MEASURED_TRIPS_SQL = f"""
SELECT *,
  CASE WHEN regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(trim(distancia) AS DECIMAL(28,10)) END AS dist,
  CASE WHEN regexp_full_match(trim(distancia), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(CAST(trim(distancia) AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) END AS units
FROM ({SILVER_TRIPS_SQL}) s
"""


def _mean_sql(units: str = "units", dist: str = "dist") -> str:
    s, n = f"sum({units})", f"count({dist})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((200 * abs({s}) + {n} * 10000000000) "
        f"// (2 * {n} * 10000000000)) AS DECIMAL(17,2)) * 0.01 AS DECIMAL(17,2)) END"
    )


def measures_sql(count_type: str = "INT") -> str:
    """DuckDB select list of the eight daily measures over measured silver rows."""
    return f"""
  CAST(count(*) AS {count_type}) AS qt_corr,
  CAST(count(*) FILTER (WHERE categoria = 'negocio') AS {count_type}) AS qt_corr_neg,
  CAST(count(*) FILTER (WHERE categoria = 'pessoal') AS {count_type}) AS qt_corr_pess,
  CAST(round(max(dist), 2) AS DECIMAL(17,2)) AS vl_max_dist,
  CAST(round(min(dist), 2) AS DECIMAL(17,2)) AS vl_min_dist,
  {_mean_sql()} AS vl_avg_dist,
  CAST(count(*) FILTER (WHERE proposito = 'reunião') AS {count_type}) AS qt_corr_reuni,
  CAST(count(*) FILTER (WHERE proposito IS NOT NULL AND proposito <> 'reunião') AS {count_type}) AS qt_corr_nao_reuni"""


GOLD_DAILY_SUMMARY_SQL = f"""
SELECT dt_refe, {measures_sql()}
FROM ({MEASURED_TRIPS_SQL}) m
GROUP BY dt_refe
"""

GOLD_DAILY_SUMMARY_TEXT_ORDER_SQL = f"""
SELECT dt_refe,
  CAST(count(*) AS INT) AS qt_corr,
  CAST(count(*) FILTER (WHERE categoria = 'negocio') AS INT) AS qt_corr_neg,
  CAST(count(*) FILTER (WHERE categoria = 'pessoal') AS INT) AS qt_corr_pess,
  CASE WHEN regexp_full_match(trim(max(distancia)), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(round(CAST(trim(max(distancia)) AS DECIMAL(28,10)), 2) AS DECIMAL(17,2)) END AS vl_max_dist,
  CASE WHEN regexp_full_match(trim(min(distancia)), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(round(CAST(trim(min(distancia)) AS DECIMAL(28,10)), 2) AS DECIMAL(17,2)) END AS vl_min_dist,
  {_mean_sql()} AS vl_avg_dist,
  CAST(count(*) FILTER (WHERE proposito = 'reunião') AS INT) AS qt_corr_reuni,
  CAST(count(*) FILTER (WHERE proposito IS NOT NULL AND proposito <> 'reunião') AS INT) AS qt_corr_nao_reuni
FROM ({MEASURED_TRIPS_SQL}) m
GROUP BY dt_refe
"""

AGG_COUNT_SQL = f"SELECT dt_refe, qt_corr FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
AGG_COUNT_BY_CATEGORY_SQL = f"SELECT dt_refe, qt_corr_neg, qt_corr_pess FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
AGG_COUNT_MATCHING_SQL = f"SELECT dt_refe, qt_corr_reuni FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
AGG_COUNT_DECLARED_OTHER_SQL = f"SELECT dt_refe, qt_corr_nao_reuni FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
AGG_MAX_SQL = f"SELECT dt_refe, vl_max_dist FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
AGG_MIN_SQL = f"SELECT dt_refe, vl_min_dist FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
AGG_AVG_SQL = f"SELECT dt_refe, vl_avg_dist FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
FILTER_ROWS_SQL = f"SELECT * FROM ({GOLD_DAILY_SUMMARY_SQL}) g WHERE qt_corr_pess > 0"
SQL_OVER_LAYERS_SQL = f"SELECT * FROM ({GOLD_DAILY_SUMMARY_SQL}) g WHERE qt_corr_neg > 0"
PROJECT_COLUMNS_SQL = f"SELECT dt_refe, qt_corr_pess FROM ({GOLD_DAILY_SUMMARY_SQL}) g"
COUNT_PARTITIONS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS partitions FROM (SELECT DISTINCT dt_refe FROM ({GOLD_DAILY_SUMMARY_SQL}) g) d"
GOLD_BACKFILL_RANGE_SQL = f"SELECT * FROM ({GOLD_DAILY_SUMMARY_SQL}) g WHERE dt_refe BETWEEN '2019-11-25' AND '2019-12-01'"
LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows FROM trip_log
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM ({SILVER_TRIPS_SQL}) s
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM ({GOLD_DAILY_SUMMARY_SQL}) g
"""
CALENDAR_ROLLUP_SQL = f"""
WITH m AS ({MEASURED_TRIPS_SQL})
SELECT 'day' AS level, dt_refe AS period, {measures_sql("BIGINT")} FROM m GROUP BY dt_refe
UNION ALL
SELECT 'month', substr(dt_refe, 1, 7), {measures_sql("BIGINT")} FROM m GROUP BY substr(dt_refe, 1, 7)
UNION ALL
SELECT 'year', substr(dt_refe, 1, 4), {measures_sql("BIGINT")} FROM m GROUP BY substr(dt_refe, 1, 4)
UNION ALL
SELECT 'all', NULL, {measures_sql("BIGINT")} FROM m
"""
DAILY_SUMMARY_BY_ORIGIN_SQL = f"""
SELECT dt_refe, local_inicio, {measures_sql()}
FROM ({MEASURED_TRIPS_SQL}) m
GROUP BY dt_refe, local_inicio
"""
DAY_OVER_DAY_CHANGE_SQL = f"""
SELECT dt_refe, qt_corr,
  lag(dt_refe) OVER (ORDER BY dt_refe) AS prev_dt_refe,
  lag(qt_corr) OVER (ORDER BY dt_refe) AS prev_qt_corr,
  CAST(qt_corr - lag(qt_corr) OVER (ORDER BY dt_refe) AS INT) AS delta
FROM ({GOLD_DAILY_SUMMARY_SQL}) g
"""
ROLLING_7DAY_TRIPS_SQL = f"""
SELECT a.dt_refe, CAST(sum(b.qt_corr) AS BIGINT) AS trips_7d, CAST(count(*) AS INT) AS days_7d
FROM ({GOLD_DAILY_SUMMARY_SQL}) a JOIN ({GOLD_DAILY_SUMMARY_SQL}) b
  ON CAST(b.dt_refe AS DATE) BETWEEN CAST(a.dt_refe AS DATE) - INTERVAL 6 DAY AND CAST(a.dt_refe AS DATE)
GROUP BY a.dt_refe
"""
CUSTOM_RULES_REFRESH_SQL = f"""
SELECT dt_refe, qt_corr,
  CAST(neg AS INT) AS qt_corr_neg, CAST(pess AS INT) AS qt_corr_pess, vl_max_dist, vl_min_dist, vl_avg_dist,
  CAST(reuni AS INT) AS qt_corr_reuni, CAST(stated - reuni AS INT) AS qt_corr_nao_reuni
FROM ({GOLD_DAILY_SUMMARY_SQL}) g JOIN (
  SELECT dt_refe,
    count(*) FILTER (WHERE trim(categoria, ' ') IN ('negocio', 'neg' || chr(243) || 'cio')) AS neg,
    count(*) FILTER (WHERE trim(categoria, ' ') = 'pessoal') AS pess,
    count(*) FILTER (WHERE trim(proposito, ' ') IN ('reuniao', 'reuni' || chr(227) || 'o', 'reunia' || chr(771) || 'o')) AS reuni,
    count(proposito) AS stated
  FROM ({SILVER_TRIPS_SQL}) s GROUP BY dt_refe) c USING (dt_refe)
"""
GOLD_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (VALUES (1, 0::BIGINT), (2, 0::BIGINT), (3, 0::BIGINT), (4, 0::BIGINT), (5, 0::BIGINT), (6, 0::BIGINT)) t(law, violations)
"""


# ---------------------------------------------------------------------------------------
# Stored pipeline over trip_log
# ---------------------------------------------------------------------------------------

def stored_layers(spark: SparkSession, data_dir: str, with_gold: bool = True) -> layers.Layers:
    """Run bronze (all of trip_log as one batch), silver and optionally gold into a fresh
    workspace; return the layers."""
    ws = tables.new_workspace(spark)
    lay = layers.Layers.in_workspace(ws)
    layers.ingest_rows(spark, inputs.trip_log(spark, data_dir), lay)
    layers.silver_clean(spark, lay)
    if with_gold:
        layers.gold_from_silver(spark, lay)
    return lay


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the stored gold table, one row of trip counts and distance statistics per
    start day, after bronze, silver and gold have run over all of trip_log."""
    lay = stored_layers(spark, data_dir)
    return layers.read_gold(spark, lay)


def custom_rules_refresh(
    spark: SparkSession,
    data_dir: str,
    transforms: tuple[clean.Transform, ...] = (clean.trim_values("categoria", "proposito"),),
    business: tuple[str, ...] = ("negocio", "neg\u00f3cio"),
    personal: tuple[str, ...] = ("pessoal",),
    meeting: tuple[str, ...] = ("reuniao", "reuni\u00e3o", "reunia\u0303o"),
) -> DataFrame:
    """The stored gold table under rules of the user's own: ``transforms`` run after the standard
    ones and shape the stored labels, and the label lists set what counts. The defaults also
    count labels with outer blanks, with or without accents, in either Unicode form."""
    lay = layers.Layers.in_workspace(tables.new_workspace(spark))
    layers.ingest_rows(spark, inputs.trip_log(spark, data_dir), lay)
    layers.silver_clean(spark, lay, transforms=[*clean.silver_transforms(), *transforms])
    layers.gold_from_silver(spark, lay, business=business, personal=personal, meeting=meeting)
    return layers.read_gold(spark, lay)


def daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold rows computed lazily from silver (same values as the stored table)."""
    return layers.daily_summary(inputs.silver_trips(spark, data_dir))


def gold_daily_summary_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary with min and max taken from the distance texts compared as text."""
    return layers.daily_summary(inputs.silver_trips(spark, data_dir), ordering="text")


def _gold_columns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return daily_gold(spark, data_dir).select("dt_refe", *cols)


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day."""
    return _gold_columns(spark, data_dir, "qt_corr")


def agg_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and personal trips per day."""
    return _gold_columns(spark, data_dir, "qt_corr_neg", "qt_corr_pess")


def agg_count_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting trips per day."""
    return _gold_columns(spark, data_dir, "qt_corr_reuni")


def agg_count_declared_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day with a stated purpose other than a meeting."""
    return _gold_columns(spark, data_dir, "qt_corr_nao_reuni")


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest distance per day, in numeric order."""
    return _gold_columns(spark, data_dir, "vl_max_dist")


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest distance per day, in numeric order."""
    return _gold_columns(spark, data_dir, "vl_min_dist")


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean distance per day, rounded half-up."""
    return _gold_columns(spark, data_dir, "vl_avg_dist")


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold days with at least one personal trip."""
    return daily_gold(spark, data_dir).where(F.col("qt_corr_pess") > 0)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold columns asked for in upper case, resolved regardless of case."""
    return explore.project_columns(daily_gold(spark, data_dir), "DT_REFE", "QT_CORR_PESS")


def count_partitions(spark: SparkSession, data_dir: str, lay: layers.Layers | None = None) -> DataFrame:
    """Number of day partitions of the gold table ``lay`` holds (NULL counts as one); without
    stored layers, those that gold would have, counted from the trips' day keys alone."""
    days = inputs.silver_trips(spark, data_dir) if lay is None else layers.read_gold(spark, lay)
    return explore.count_distinct_values(days, "dt_refe", "partitions")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five gold rows for a quick look."""
    return explore.preview(daily_gold(spark, data_dir), 5)


def sql_over_layers(spark: SparkSession, data_dir: str, lay: layers.Layers | None = None) -> DataFrame:
    """Layers exposed as views; SQL in upper case picks the days with a business trip.

    The views show the stored layers ``lay``, or else what the layers would hold: a query then
    computes only what it asks for.
    """
    views = {
        "BRONZE": inputs.trip_log(spark, data_dir) if lay is None else layers.read_bronze(spark, lay),
        "SILVER": inputs.silver_trips(spark, data_dir) if lay is None else layers.read_silver(spark, lay),
        "GOLD": daily_gold(spark, data_dir) if lay is None else layers.read_gold(spark, lay),
    }
    return explore.sql_over_views(spark, views, "SELECT * FROM GOLD WHERE QT_CORR_NEG > 0")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in bronze, silver and gold after a full run over trip_log."""
    lay = stored_layers(spark, data_dir)
    return explore.layer_row_counts(
        {
            "bronze": layers.read_bronze(spark, lay),
            "silver": layers.read_silver(spark, lay),
            "gold": layers.read_gold(spark, lay),
        }
    )


def gold_backfill_range(spark: SparkSession, data_dir: str, first: str = "2019-11-25", last: str = "2019-12-01") -> DataFrame:
    """Recompute gold for ``first``..``last`` only, over a gold table that already holds
    every day: silver is read for those day partitions only, only those gold days are
    replaced and the others stay as they are. Returns the gold rows of the range."""
    lay = stored_layers(spark, data_dir, with_gold=True)
    layers.gold_from_silver(spark, lay, days=(first, last))
    return layers.read_gold(spark, lay).where(F.col("dt_refe").between(first, last))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures rolled up by day, month, year and overall, each computed from the
    group's silver rows, in one aggregation over grouping sets."""
    silver = inputs.silver_trips(spark, data_dir).withColumns(
        {"_year": F.substring("dt_refe", 1, 4), "_month": F.substring("dt_refe", 1, 7)}
    )
    rolled = summarize(silver, ["_year", "_month", "dt_refe"], count_type="bigint", rollup=True)
    level = (
        F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month").when(F.col("_gid") == 3, "year").otherwise("all")
    )
    period = F.when(F.col("_gid") == 0, F.col("dt_refe")).when(F.col("_gid") == 1, F.col("_month")).when(F.col("_gid") == 3, F.col("_year"))
    return rolled.select(level.alias("level"), period.alias("period"), *[c for c in rolled.columns if c.startswith(("qt_", "vl_"))])


def daily_summary_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures per day and origin place (NULL origin is its own group)."""
    return summarize(inputs.silver_trips(spark, data_dir), ["dt_refe", "local_inicio"])


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's trips next to the previous day with data, and the change.

    The daily table holds one row per calendar day, so ordering it in one window is
    bounded by the calendar, not by the data volume.
    """
    gold = daily_gold(spark, data_dir).select("dt_refe", "qt_corr")
    w = Window.orderBy("dt_refe")
    prev_day = F.lag("dt_refe").over(w)
    prev_n = F.lag("qt_corr").over(w)
    return gold.select(
        "dt_refe", "qt_corr", prev_day.alias("prev_dt_refe"), prev_n.alias("prev_qt_corr"),
        (F.col("qt_corr") - prev_n).cast("int").alias("delta"),
    )


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in the seven calendar days ending on each gold day (missing days count 0)."""
    gold = daily_gold(spark, data_dir).select(F.to_date("dt_refe").alias("_d"), "dt_refe", "qt_corr")
    w = Window.orderBy(F.unix_date(F.col("_d"))).rangeBetween(-6, 0)
    return gold.select(
        "dt_refe",
        F.sum("qt_corr").over(w).cast("bigint").alias("trips_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


def gold_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored gold table against silver and its own laws; one row per law with
    the number of days breaking it."""
    lay = stored_layers(spark, data_dir)
    return explore.gold_consistency(layers.read_silver(spark, lay), layers.read_gold(spark, lay))
