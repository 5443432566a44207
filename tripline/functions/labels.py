"""Category and purpose labels that the daily measures count.

Labels are compared after lower-casing only: no trimming, no accent or Unicode-form
folding. That keeps the measures faithful to what the logbook holds; the label audits
show which spellings fall outside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case category meaning a business trip.
BUSINESS = "negocio"
# Lower-case category meaning a personal trip.
PERSONAL = "pessoal"
# Lower-case purpose meaning a meeting (precomposed 'ã').
MEETING = "reunião"

# Columns that a silver row must have filled, and the labels lower-cased there.
SILVER_REQUIRED = ("dt_refe", "categoria", "distancia")
LABEL_COLUMNS = ("categoria", "proposito")
# Columns a delivered file must name for its rows to be loaded.
REQUIRED_COLUMNS = ("data_inicio", "categoria", "distancia", "proposito")
# Text columns of a trip row, in file order, and the optional note column carried along.
TRIP_COLUMNS = (
    "data_inicio",
    "data_fim",
    "categoria",
    "local_inicio",
    "local_fim",
    "distancia",
    "proposito",
)
NOTE_COLUMN = "observacao"
TEXT_COLUMNS = TRIP_COLUMNS + (NOTE_COLUMN,)


def lower_label(c: Column | str) -> Column:
    """Full Unicode lower case of a label; NULL stays NULL."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def is_label(c: Column | str, labels: str | tuple[str, ...] | list[str]) -> Column:
    """True when the (already lower-cased) column equals one of ``labels`` exactly."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(labels, str):
        return col == F.lit(labels)
    return col.isin(list(labels))
