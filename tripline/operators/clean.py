"""Column transforms of the silver stage and the row filter that follows them.

Each transform is a function from DataFrame to DataFrame, so a chain is just
``df.transform(f).transform(g)``; Catalyst collapses the chain into one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import dates, labels

Transform = Callable[[DataFrame], DataFrame]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name so later stages bind by name."""
    return df.toDF(*[c.lower() for c in df.columns])


def derive_day_key(
    input_col: str = "data_inicio", output_col: str = "dt_refe", pattern: str = dates.DAY_PATTERN
) -> Transform:
    """Transform adding ``output_col``: the 'yyyy-MM-dd' day of ``input_col`` (date part in
    ``pattern``), NULL when that is not a real date. Other columns are kept."""

    def apply(df: DataFrame) -> DataFrame:
        return df.withColumn(output_col, dates.day_key(F.col(input_col), pattern))

    return apply


def lowercase_values(*columns: str) -> Transform:
    """Transform lower-casing ``columns`` in place, without trimming or folding accents."""

    def apply(df: DataFrame) -> DataFrame:
        return df.withColumns({c: labels.lower_label(c) for c in columns})

    return apply


def trim_values(*columns: str) -> Transform:
    """Transform removing blanks (U+0020) at both ends of ``columns``."""

    def apply(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.trim(c) for c in columns})

    return apply


def transform_chain(df: DataFrame, transforms: Iterable[Transform]) -> DataFrame:
    """Apply ``transforms`` in order."""
    return reduce(lambda acc, t: acc.transform(t), transforms, df)


def silver_transforms(pattern: str = dates.DAY_PATTERN) -> list[Transform]:
    """The silver chain: day key, then lower case of category, then of purpose."""
    return [
        derive_day_key("data_inicio", "dt_refe", pattern),
        lowercase_values("categoria"),
        lowercase_values("proposito"),
    ]


def drop_incomplete_rows(df: DataFrame, required: Iterable[str] = labels.SILVER_REQUIRED) -> DataFrame:
    """Drop rows with NULL in any ``required`` column; empty strings are kept."""
    return df.na.drop(how="any", subset=list(required))


def flag_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows silver would drop, with one flag per missing field (no_day, no_category, no_distance)."""
    flagged = df.withColumns(
        {
            "no_day": F.col("dt_refe").isNull(),
            "no_category": F.col("categoria").isNull(),
            "no_distance": F.col("distancia").isNull(),
        }
    )
    return flagged.where(F.col("no_day") | F.col("no_category") | F.col("no_distance"))


def to_silver(raw: DataFrame, pattern: str = dates.DAY_PATTERN, transforms: Iterable[Transform] | None = None) -> DataFrame:
    """Raw trip rows to silver rows: the transform chain, then the incomplete-row filter."""
    return drop_incomplete_rows(transform_chain(raw, silver_transforms(pattern) if transforms is None else transforms))
