"""Restoring, versioning and erasing, on made-up deliveries and against the refresh itself."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripline.plans import layers, merged, refresh
from tripline.sources import tables

A, B = "O'Neil \\ 1", "BBB2"  # made-up logbooks; one needs quoting


@pytest.fixture(scope="module")
def inp(spark):
    # Made-up deliveries. a1: three trips on the 5th (one twice) and one on the 6th. a2 replaces
    # the 5th and repeats one of them. b1 is sent again as b2, which leaves a trip out. a3 arrives
    # in April with the 6th. The rejected text file never counts.
    manifest = [(1, "a1.csv", A, "01-20", "rows"), (2, "a2.csv", A, "02-03", "rows"), (3, "b.csv", B, "01-25", "rows"),
                (4, "b.csv", B, "02-10", "rows"), (5, "a3.csv", A, "04-02", "rows"), (6, "a1.csv", A, "05-01", "text")]
    trips = [(1, "01-05-2019", "x", "1"), (1, "01-05-2019", "x", "1"), (1, "01-05-2019", None, "2"), (1, "01-05-2019", "y", "3"), (1, "01-06-2019", "z", "4"),
             (2, "01-05-2019", "y", "3"), (2, "01-05-2019", "new", "5"), (3, "01-05-2019", "p", "6"), (3, "01-05-2019", "q", "7"), (4, "01-05-2019", "p", "6.5"),
             (5, "01-06-2019", "w", "8"), (1, "01-07-2019", "only", "9")]
    rows = spark.createDataFrame([(i, day + " 10:00", None, "Negocio", place, None, km, None, None) for i, day, place, km in trips], layers.BRONZE_SCHEMA)
    return refresh.RefreshInput(
        manifest=spark.createDataFrame([(i, f, b, dt.datetime.strptime("2019-" + d, "%Y-%m-%d"), p) for i, f, b, d, p in manifest],
                                       "delivery_id long, file_name string, logbook string, delivered_at timestamp_ntz, payload string"),
        rows=rows, lines=spark.createDataFrame([(6, 1, "data_inicio;categoria"), (6, 2, "01-05-2019 10:00;Negocio")], "delivery_id long, line_no int, line string"))


@pytest.fixture()
def lay(spark, inp):
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark, "t"))
    refresh.refresh(spark, inp, lay)
    return lay


def _gold(df):
    return sorted(map(tuple, df.collect()))


def _versions_by_refresh(inp):
    """One refresh result for each month, from only the deliveries that had arrived."""
    months = sorted({(r.delivered_at.year, r.delivered_at.month) for r in inp.manifest.collect()})
    out = []
    for y, m in months:
        end = dt.date(y + m // 12, m % 12 + 1, 1)
        early = refresh.RefreshInput(inp.manifest.where(F.col("delivered_at") < F.lit(end)), inp.rows, inp.lines)
        out += [(end - dt.timedelta(days=1), *r) for r in layers.daily_summary(refresh.final_silver(early)).collect()]
    return sorted(out)


def _silver(spark, lay):
    return Counter(tuple(r) for r in layers.read_silver(spark, lay.as_layers()).select(*layers.SILVER_SCHEMA.names, "logbook").collect())


@pytest.mark.parametrize("cut", [None, "replace_partitions", "empty_table"])
def test_later_deliveries_replace_their_days_in_merged_silver(spark, inp, lay, monkeypatch, cut):
    own = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark, "t"))
    refresh.refresh(spark, replace(inp, manifest=inp.manifest.where("delivered_at < '2019-02-01'")), own)
    before = _silver(spark, own)
    if cut:
        with monkeypatch.context() as broken:
            broken.setattr(tables, cut, lambda *_, **__: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                merged.merge(spark, own.silver.name, own.silver.path)
    else:
        merged.merge(spark, own.silver.name, own.silver.path)
        assert {r.files for r in merged.stored_files(spark, own.silver.name).collect()} == {1}
        assert spark.table(own.silver.name).isEmpty()
    assert _silver(spark, own) == before
    refresh.refresh(spark, inp, own)
    assert _silver(spark, own) == _silver(spark, lay)
    assert _gold(layers.read_gold(spark, own.as_layers())) == _gold(layers.read_gold(spark, lay.as_layers()))
    merged.merge(spark, own.silver.name, own.silver.path, rows_per_file=2)
    assert _silver(spark, own) == _silver(spark, lay)
    files = {r.dt_refe: r.files for r in merged.stored_files(spark, own.silver.name).collect()}
    rows = Counter(r.dt_refe for r in layers.read_silver(spark, own.as_layers()).collect())
    assert files.keys() == rows.keys() and all(files[d] <= -(-rows[d] // 2) for d in rows)
    stored = set(glob.glob(f"{own.silver.path}*/**/*.parquet", recursive=True))
    merged.merge(spark, own.silver.name, own.silver.path)
    assert set(glob.glob(f"{own.silver.path}*/**/*.parquet", recursive=True)) == stored


def test_only_rows_of_other_vehicles_are_stored_twice(spark, inp):
    """What silver or merged silver doesn't hold yet is written to it at once, without a copy beside it."""
    own = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark, "t"))
    refresh.refresh(spark, replace(inp, manifest=inp.manifest.where("delivery_id IN (1, 3)")), own)
    written, write = [], tables.write_table

    def noted(df, name, *args, **kwargs):
        written.append((name.split(".")[-1], Counter(r.delivery_id for r in df.collect())))
        write(df, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(tables, "write_table", noted)
        merged.merge(spark, own.silver.name, own.silver.path)
        assert [name for name, rows in written if rows] == []
        refresh.refresh(spark, replace(inp, manifest=inp.manifest.where("delivery_id IN (1, 2, 3)")), own)
        assert {name for name, rows in written if rows} == {"bronze", "journal"}
        written.clear()
        merged.merge(spark, own.silver.name, own.silver.path)
    # The 5th: a2 replaces a1, and the two trips of b1 are kept.
    assert written == [("silver_merging", Counter({3: 2}))]
