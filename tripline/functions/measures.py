"""Aggregate expressions of the daily trip summary, reusable over any grouping.

Every measure is a plain Spark aggregate (count, count_if, min, max, sum), so the whole
summary is one hash aggregation with a map-side partial step: a hot day or place is folded
inside each task before the shuffle, and the shuffle carries one row per key and task.

``prepare_measures`` adds the two helper columns the aggregates need (decimal distance and
its integral units); ``summary_aggregates`` returns the aggregate columns and
``finish_summary`` turns the partial sums into the published decimal statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions import distance as dist
from tripline.functions import labels as lab

DIST = "_dist"
UNITS = "_dist_units"
MEASURED = "_measured"
UNIT_SUM = "_unit_sum"
TEXT_MAX = "_text_max"
TEXT_MIN = "_text_min"

# Published measure columns, in order, after the group keys.
SUMMARY_COLUMNS = (
    "qt_corr",
    "qt_corr_neg",
    "qt_corr_pess",
    "vl_max_dist",
    "vl_min_dist",
    "vl_avg_dist",
    "qt_corr_reuni",
    "qt_corr_nao_reuni",
)
COUNT_COLUMNS = ("qt_corr", "qt_corr_neg", "qt_corr_pess", "qt_corr_reuni", "qt_corr_nao_reuni")


def prepare_measures(df: DataFrame, distance_col: str = "distancia") -> DataFrame:
    """Add the parsed decimal distance and its integral units."""
    d = dist.distance(F.col(distance_col))
    return df.withColumn(DIST, d).withColumn(UNITS, dist.distance_units(F.col(DIST)))


def count_aggregates(
    business: tuple[str, ...] = (lab.BUSINESS,),
    personal: tuple[str, ...] = (lab.PERSONAL,),
    meeting: tuple[str, ...] = (lab.MEETING,),
) -> list[Column]:
    """Counts of trips by label and the distance sum, over prepared silver rows."""
    cat = F.col("categoria")
    purpose = F.col("proposito")
    return [
        F.count(F.lit(1)).alias("qt_corr"),
        F.count_if(lab.is_label(cat, business)).alias("qt_corr_neg"),
        F.count_if(lab.is_label(cat, personal)).alias("qt_corr_pess"),
        F.count_if(lab.is_label(purpose, meeting)).alias("qt_corr_reuni"),
        F.count_if(purpose.isNotNull() & ~lab.is_label(purpose, meeting)).alias("qt_corr_nao_reuni"),
        F.count(F.col(DIST)).alias(MEASURED),
        F.try_sum(F.col(UNITS)).alias(UNIT_SUM),
    ]


def summary_aggregates(**labels) -> list[Column]:
    """Aggregate columns over prepared silver rows, with min and max of the parsed distance;
    see ``finish_summary``. ``labels`` are those of ``count_aggregates``."""
    return [*count_aggregates(**labels), F.max(F.col(DIST)).alias(TEXT_MAX), F.min(F.col(DIST)).alias(TEXT_MIN)]


def merge_aggregates() -> list[Column]:
    """Aggregates that merge rows of ``summary_aggregates`` output (partials) exactly."""
    counts = ["qt_corr", "qt_corr_neg", "qt_corr_pess", "qt_corr_reuni", "qt_corr_nao_reuni", MEASURED]
    units = dist.merged_units(F.col(UNIT_SUM), F.col(MEASURED)).alias(UNIT_SUM)
    return [F.sum(c).alias(c) for c in counts] + [units, F.max(TEXT_MAX).alias(TEXT_MAX), F.min(TEXT_MIN).alias(TEXT_MIN)]


def finish_summary(agg: DataFrame, keys: list[str], ordering: str = "numeric", count_type: str = "int") -> DataFrame:
    """Published summary columns from the aggregate: counts cast to ``count_type`` and
    distance statistics rounded half-up to decimal(17,2)."""
    if ordering == "numeric":
        vmax, vmin = dist.round2(F.col(TEXT_MAX)), dist.round2(F.col(TEXT_MIN))
    else:
        vmax, vmin = dist.text_extreme_to_stat(F.col(TEXT_MAX)), dist.text_extreme_to_stat(F.col(TEXT_MIN))
    return agg.select(
        *[F.col(k) for k in keys],
        F.col("qt_corr").cast(count_type).alias("qt_corr"),
        F.col("qt_corr_neg").cast(count_type).alias("qt_corr_neg"),
        F.col("qt_corr_pess").cast(count_type).alias("qt_corr_pess"),
        vmax.alias("vl_max_dist"),
        vmin.alias("vl_min_dist"),
        dist.mean_half_up(F.col(UNIT_SUM), F.col(MEASURED)).alias("vl_avg_dist"),
        F.col("qt_corr_reuni").cast(count_type).alias("qt_corr_reuni"),
        F.col("qt_corr_nao_reuni").cast(count_type).alias("qt_corr_nao_reuni"),
    )


def summarize(
    df: DataFrame,
    keys: list[str],
    ordering: str = "numeric",
    count_type: str = "int",
    rollup: bool = False,
    **labels,
) -> DataFrame:
    """The daily trip summary of silver rows, grouped by ``keys`` (one hash aggregation).

    ``ordering='numeric'`` takes min and max of the parsed distance. ``ordering='text'``
    takes them from the distance texts compared by code point (so '5' is above '48', as a
    min or max over a text column gives), and converts the chosen text afterwards. Text
    extremes need sorted rows, so rows with equal texts are folded by hashing first.

    With ``rollup=True`` the groups are rolled up as a hierarchy (all keys, all but the last,
    ..., none), and ``_gid`` holds Spark's grouping id.
    """
    if ordering not in ("numeric", "text"):
        raise ValueError(f"ordering must be 'numeric' or 'text', not {ordering!r}")
    prepared = prepare_measures(df)
    if ordering == "text":
        texts = prepared.groupBy(*keys, F.col("distancia").alias(TEXT_MAX)).agg(*count_aggregates(**labels))
        agg = texts.withColumn(TEXT_MIN, F.col(TEXT_MAX)).groupBy(*keys).agg(*merge_aggregates())
    else:
        agg = prepared.groupBy(*keys).agg(*summary_aggregates(**labels))
    if rollup:
        agg = agg.rollup(*keys).agg(*merge_aggregates(), F.grouping_id().alias("_gid"))
        keys = [*keys, "_gid"]
    return finish_summary(agg, keys, ordering, count_type)
