"""Delimited text lines to trip records, each file bound by its own header.

Delivered files do not share a header: column order, case and the set of columns vary from
file to file, so Spark's CSV reader, which applies one schema to all files, cannot bind
them by name. Instead, files are handled as lines ``(delivery_id, line_no, line)``:

* line 1 of each file is its header; its names are lower-cased;
* every later non-empty line is split with Spark's own CSV parser (``from_csv``: ';'
  separator, '"' quotes, a doubled quote is one quote, an empty field is NULL), into as many
  positional fields as the widest header;
* each wanted column is then picked by its position in that file's header, so a column the
  file lacks is NULL and a cut-short line leaves its trailing fields NULL.

Headers are one row per file; they reach the record lines through an equi-join on
delivery_id, which adaptive execution turns into a broadcast join only when the measured
header side is below the broadcast threshold, and a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions import labels

SEPARATOR = ";"
# Lines are parsed one at a time; the parser takes a new buffer for each, a megabyte by default.
CSV_OPTIONS = {"sep": SEPARATOR, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "inputBufferSize": "8192"}


def file_headers(lines: DataFrame, key: str = "delivery_id") -> DataFrame:
    """One row per file: ``header`` (names as written) and ``columns`` (lower-cased).

    Header fields are never quoted, so the header line is split on the separator.
    """
    header = F.split(F.col("line"), SEPARATOR, -1)
    return lines.where(F.col("line_no") == 1).select(
        F.col(key),
        header.alias("header"),
        F.transform(header, lambda c: F.lower(c)).alias("columns"),
    )


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty: one record each."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def header_width(headers: DataFrame) -> int:
    """Widest header among the files (a small aggregate over one row per file)."""
    width = headers.agg(F.max(F.size("header")).alias("w")).first()["w"]
    return int(width or 1)


def split_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a line as an array, NULL where it has fewer.

    The fields are taken inside ``transform``, since Spark would otherwise parse the line once for
    each of them.
    """
    parsed = F.from_csv(line, ", ".join(f"f{i} string" for i in range(width)), CSV_OPTIONS)
    return F.transform(F.array(parsed), lambda p: F.array(*[p[f"f{i}"] for i in range(width)]))[0]


def parse_records(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str] = labels.TEXT_COLUMNS,
    key: str = "delivery_id",
    width: int | None = None,
) -> DataFrame:
    """Records of the given files as ``key`` plus ``columns`` (all strings), bound by name.

    ``headers`` is ``file_headers(lines)``, possibly already filtered to accepted files;
    lines of files absent from it are left out. ``width`` is the number of positional
    fields to split into; by default the widest header.
    """
    if width is None:
        width = header_width(headers)
    fields = split_fields(F.col("line"), width)
    recs = record_lines(lines).join(headers.select(key, "columns"), on=key, how="inner")
    recs = recs.select(F.col(key), F.col("columns"), fields.alias("_fields"))
    picked = []
    for name in columns:
        pos = F.array_position(F.col("columns"), F.lit(name))
        picked.append(F.try_element_at(F.col("_fields"), F.when(pos > 0, pos.cast("int"))).alias(name))
    return recs.select(F.col(key), *picked)


def null_cells(lines: DataFrame, headers: DataFrame, key: str = "delivery_id", width: int | None = None) -> DataFrame:
    """Per file: ``records`` (non-empty lines after the header) and ``null_cells``, the
    number of NULL values over all records and all header columns."""
    if width is None:
        width = header_width(headers)
    fields = split_fields(F.col("line"), width)
    recs = record_lines(lines).join(headers.select(key, "header"), on=key, how="inner")
    n = F.size(F.col("header"))
    nulls = F.size(F.filter(F.slice(fields, 1, n), lambda v: v.isNull()))
    # A record with fewer fields than its header is padded with NULL by the parser;
    # a header wider than the split width cannot occur because width is the widest header.
    per_line = recs.select(F.col(key), nulls.alias("_nulls"))
    return per_line.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"), F.sum("_nulls").cast("bigint").alias("null_cells")
    )
