"""Day keys and minute timestamps parsed from the logbook's start and end texts.

Logbook times are written month first, ``MM-dd-yyyy HH:mm``. The day key is taken
from the date part only, so a malformed time of day does not lose the trip's day.
Everything here is a built-in Spark expression and stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the date part of a start text (month first) and of the stored day key.
DAY_PATTERN = "MM-dd-yyyy"
DAY_KEY_FORMAT = "yyyy-MM-dd"
# Full start/end text with a time of day, as the logbook writes it.
MINUTE_PATTERN = "MM-dd-yyyy HH:mm"


def _shape_regex(pattern: str) -> str:
    """Regex that a text must match digit for digit before it is parsed with ``pattern``.

    Spark's parser accepts unpadded fields ('1-2-2019'); the logbook format does not, so
    every pattern letter must be one ASCII digit and every other character must match itself.
    """
    out = []
    for ch in pattern:
        out.append("[0-9]" if ch.isalpha() else re.escape(ch))
    return r"\A" + "".join(out) + r"\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rearranged(text: Column, pattern: str) -> Column | None:
    """The day of ``text`` written as 'yyyy-MM-dd', real date or not; None when ``pattern`` has
    other fields than a year of four digits, a month and a day."""
    if sorted(re.findall(r"([A-Za-z])(\1*)", pattern)) != [("M", "M"), ("d", "d"), ("y", "yyy")]:
        return None
    return F.concat_ws("-", *(F.substring(text, pattern.index(field) + 1, len(field)) for field in ("yyyy", "MM", "dd")))


def parse_day(text: Column | str, pattern: str = DAY_PATTERN) -> Column:
    """Date from the first ``len(pattern)`` characters of ``text``, NULL unless it is a
    real calendar date written exactly in ``pattern``; the rest of the text is ignored.

    Days are cast from 'yyyy-MM-dd' where that can be cut out of the text, which is several
    times faster than parsing with a pattern.
    """
    head = F.substring(_as_col(text), 1, len(pattern))
    day = _rearranged(head, pattern)
    return F.when(head.rlike(_shape_regex(pattern)), F.try_to_date(head, pattern) if day is None else day.try_cast("date"))


def day_key(text: Column | str, pattern: str = DAY_PATTERN) -> Column:
    """'yyyy-MM-dd' day key of a start text, or NULL when its date part is not a real date."""
    key = _rearranged(_as_col(text), pattern)
    if key is None:
        return F.date_format(parse_day(text, pattern), DAY_KEY_FORMAT)
    return F.when(parse_day(text, pattern).isNotNull(), key)


def minute_timestamp(text: Column | str) -> Column:
    """Timestamp without zone of a text that is exactly 'MM-dd-yyyy HH:mm' with a real date,
    hour 00-23 and minute 00-59; NULL otherwise."""
    t = _as_col(text)
    minute = F.concat_ws(" ", _rearranged(t, DAY_PATTERN), F.substring(t, 12, 5))
    return F.when(t.rlike(_shape_regex(MINUTE_PATTERN)), minute.try_cast("timestamp_ntz"))


def start_hour(text: Column | str) -> Column:
    """Hour of day (int) of a valid 'MM-dd-yyyy HH:mm' text, else NULL."""
    return F.hour(minute_timestamp(text))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MINUTE", start, end)
