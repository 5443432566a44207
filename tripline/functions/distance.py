"""Trip distance parsing and exact decimal statistics.

Distances arrive as text. A row has a distance when the text, after trimming blanks, is an
optional minus sign, digits and an optional point followed by digits; anything else
('5,1', '12.0 km', 'N/A', '') gives no distance, but the row still counts as a trip.

Sums and means are computed in decimal, never in double, and rounded half-up (away from
zero) to two places. The mean is rounded with integer arithmetic on the exact sum so that no
intermediate rounding can move a value across a half-cent boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a distance text after trimming.
NUMBER_REGEX = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Per-row distance type: 18 integer digits and 10 decimals, far beyond any trip length.
DISTANCE_SCALE = 10
DISTANCE_TYPE = f"decimal(28,{DISTANCE_SCALE})"
# Output type of rounded distance statistics.
STAT_TYPE = "decimal(17,2)"
_UNIT = 10**DISTANCE_SCALE
# Stands for every distance too long for its type. Statistics that it decides don't fit their own
# type either and are NULL.
TOO_LONG = Decimal(10**28 - 1).scaleb(-DISTANCE_SCALE)
# What such a distance adds to a sum of units: too much for the mean of up to a billion rows.
_TOO_MANY_UNITS = Decimal(10**34)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when the trimmed text has the shape of a distance."""
    return F.trim(_as_col(text)).rlike(NUMBER_REGEX)


def distance(text: Column | str) -> Column:
    """Decimal distance of a text, NULL when the text is not a number."""
    trimmed = F.trim(_as_col(text))
    too_long = F.when(trimmed.startswith("-"), F.lit(-TOO_LONG)).otherwise(F.lit(TOO_LONG))
    return F.when(trimmed.rlike(NUMBER_REGEX), F.coalesce(trimmed.try_cast(DISTANCE_TYPE), too_long))


def distance_units(dist: Column) -> Column:
    """A decimal distance as an integral count of 10^-DISTANCE_SCALE units (decimal(38,0)).

    One that is too long counts so much that no mean with it fits its type.
    """
    units = (dist * F.lit(_UNIT).cast("decimal(11,0)")).cast("decimal(38,0)")
    return F.when(F.abs(dist) < F.lit(TOO_LONG), units).when(dist < 0, F.lit(-_TOO_MANY_UNITS)).when(dist > 0, F.lit(_TOO_MANY_UNITS))


def merged_units(unit_sum: Column, n: Column) -> Column:
    """Aggregate that adds up sums of units, each over ``n`` values; NULL when one was too long to state."""
    return F.when(F.count(unit_sum) == F.count_if(n > 0), F.try_sum(unit_sum))


def round2(value: Column) -> Column:
    """Round half-up (away from zero) to two decimals as decimal(17,2)."""
    return F.round(value, 2).try_cast(STAT_TYPE)


def mean_half_up(unit_sum: Column, n: Column) -> Column:
    """Exact mean of values whose sum is ``unit_sum`` (in distance units) over ``n`` values,
    rounded half-up to two decimals; NULL when ``n`` is 0 or NULL, or when the mean is too long.

    round(|S| / (n * U) * 100) = floor((200 |S| + n U) / (2 n U)) for the unit U, computed as
    an exact integer division on decimals, then the sign of S is put back.
    """
    unit_sum = F.when(F.abs(unit_sum) < F.lit(_TOO_MANY_UNITS / 10), unit_sum)
    n_dec = n.cast("decimal(20,0)")
    unit = F.lit(_UNIT).cast("decimal(11,0)")
    num = (F.abs(unit_sum) * F.lit(200).cast("decimal(3,0)") + n_dec * unit).cast("decimal(38,0)")
    den = (n_dec * unit * F.lit(2).cast("decimal(1,0)")).cast("decimal(38,0)")
    quotient = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when(unit_sum < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, (signed / F.lit(100)).try_cast(STAT_TYPE))


def text_extreme_to_stat(text: Column) -> Column:
    """Turn the literal min or max distance text of a group into a rounded statistic."""
    return round2(distance(text))
