"""Exploration operators: projections by any-case name, distinct values, counts, previews,
SQL over named layers and cross-layer consistency laws.

All of them return DataFrames; nothing but single summary rows reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_column(df: DataFrame, name: str) -> str:
    """The stored name of column ``name``, matched regardless of case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"no column {name!r} in {df.columns}")


def project_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by name regardless of case; the stored names are kept."""
    return df.select(*[F.col(resolve_column(df, n)) for n in names])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (exact text; NULL is one value)."""
    return df.select(column).distinct()


def count_distinct_values(df: DataFrame, column: str, alias: str = "n") -> DataFrame:
    """Exact number of distinct values of ``column``, NULL counting as one value.

    ``count(DISTINCT c)`` would skip NULL, so the values are de-duplicated first.
    """
    return df.select(column).distinct().agg(F.count(F.lit(1)).cast("bigint").alias(alias))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of ``df`` (all of them when it has fewer)."""
    return df.limit(n)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register ``views`` under their names for this session and run ``query`` over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """One row per layer with its row count, duplicates included."""
    counts = [
        frame.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("layer"), "rows")
        for name, frame in layers.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def gold_consistency(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Laws linking the daily table to silver; one row per law with its violations.

    1 qt_corr sums to silver's row count (0 or 1); 2 each day's qt_corr equals its silver
    rows; 3 business + personal <= qt_corr; 4 meeting + other declared <= qt_corr;
    5 min <= mean <= max where not NULL; 6 silver days and gold days are the same set.
    """
    per_day = silver.groupBy("dt_refe").agg(F.count(F.lit(1)).alias("_silver_rows"))
    joined = gold.join(per_day, "dt_refe", "full_outer")
    min_, avg_, max_ = F.col("vl_min_dist"), F.col("vl_avg_dist"), F.col("vl_max_dist")
    laws = joined.agg(
        F.coalesce(F.sum("qt_corr"), F.lit(0)).alias("_gold_total"),
        F.coalesce(F.sum("_silver_rows"), F.lit(0)).alias("_silver_total"),
        F.count_if(F.col("qt_corr").isNotNull() & F.col("_silver_rows").isNotNull()
                   & (F.col("qt_corr") != F.col("_silver_rows"))).alias("l2"),
        F.count_if(F.col("qt_corr_neg") + F.col("qt_corr_pess") > F.col("qt_corr")).alias("l3"),
        F.count_if(F.col("qt_corr_reuni") + F.col("qt_corr_nao_reuni") > F.col("qt_corr")).alias("l4"),
        F.count_if((min_ > avg_) | (avg_ > max_) | (min_ > max_)).alias("l5"),
        F.count_if(F.col("qt_corr").isNull() | F.col("_silver_rows").isNull()).alias("l6"),
    )
    l1 = F.when(F.col("_gold_total") != F.col("_silver_total"), 1).otherwise(0)
    rows = F.array(
        F.struct(F.lit(1).alias("law"), l1.cast("bigint").alias("violations")),
        *[F.struct(F.lit(i).alias("law"), F.col(f"l{i}").cast("bigint").alias("violations")) for i in range(2, 7)],
    )
    return laws.select(F.explode(rows).alias("r")).select("r.law", "r.violations")
