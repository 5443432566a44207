"""Data-quality checks: column contracts, completeness, null profiles and exact copies.

All checks are aggregations with a map-side partial step, so a delivery holding a large
share of all rows is folded inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions import labels


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; the message names them."""

    def __init__(self, missing: Sequence[str], source: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def missing_columns(columns: Sequence[str], required: Sequence[str] = labels.REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns`` (exact, case-sensitive), in required order."""
    present = set(columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, required: Sequence[str] = labels.REQUIRED_COLUMNS) -> bool:
    """True when every required column is present in ``df`` (case-sensitive)."""
    return not missing_columns(df.columns, required)


def require_columns(df: DataFrame, required: Sequence[str] = labels.REQUIRED_COLUMNS, source: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise MissingColumnsError naming what is missing."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing, source)
    return df


def missing_required(columns: Column, required: Sequence[str] = labels.REQUIRED_COLUMNS) -> Column:
    """Array of required names absent from the array column ``columns``, in required order."""
    return F.array_except(F.array(*[F.lit(r) for r in required]), F.coalesce(columns, F.array().cast("array<string>")))


def has_required(columns: Column, required: Sequence[str] = labels.REQUIRED_COLUMNS) -> Column:
    """True when the array column ``columns`` holds every required name."""
    return F.size(missing_required(columns, required)) == 0


def extra_columns(columns: Column, known: Sequence[str] = labels.TEXT_COLUMNS) -> Column:
    """Names in ``columns`` outside ``known``, in their order."""
    known_arr = F.array(*[F.lit(k) for k in known])
    return F.filter(columns, lambda c: ~F.array_contains(known_arr, c))


def check_non_null(df: DataFrame, columns: Sequence[str]) -> bool:
    """True when no row has NULL in any of ``columns``; true for an empty table.

    One aggregation pass; nothing but one row returns to the driver.
    """
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    bad = df.agg(F.count_if(any_null).alias("bad")).first()["bad"]
    return bad == 0


def complete_by(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per ``key``: ``complete`` is true when none of its rows has NULL in ``columns``."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return df.groupBy(key).agg((F.count_if(any_null) == 0).alias("complete"))


def null_profile(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per (key, column): rows, nulls and empties (exactly ''), from one aggregation.

    The wide per-key aggregate is unpivoted afterwards, so the data is read and shuffled once.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c) == "").alias(f"e{i}"))
    wide = df.groupBy(key).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"), F.col(f"e{i}").alias("empties"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(F.col(key), F.col("rows"), stacked.alias("s")).select(
        F.col(key), F.col("s.column").alias("column"), F.col("rows"), F.col("s.nulls").alias("nulls"), F.col("s.empties").alias("empties")
    )


def copy_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns`` (NULL equal to NULL) with ``copies``: how often each occurs."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_report(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per ``key`` with at least one repeated row: rows, distinct_rows and copies."""
    per_row = copy_counts(df, columns)
    per_key = per_row.groupBy(key).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.withColumn("copies", F.col("rows") - F.col("distinct_rows")).where(F.col("copies") > 0)
