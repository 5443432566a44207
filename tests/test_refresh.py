"""The delivery refresh: late files replace their (logbook, day) pairs, restarts are safe."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from tripline.plans import layers, refresh, vehicle_days
from tripline.sources import tables

MANIFEST_SCHEMA = "delivery_id bigint, logbook string, delivered_at timestamp_ntz, payload string"


def _day(n: int) -> str:
    return f"01-{n:02d}-2019 10:00"


def _input(spark, trips):
    # Made-up deliveries and trips for the test.
    # batch one (delivery 1): days 1-20, distance 1; batch two (delivery 2, later): days 15-30, distance 2
    # delivery 3 (other vehicle, between them) has day 16; delivery 4 has nothing clean
    rows = [(1, _day(d), None, "Negocio", "A", "B", "1", None) for d in range(1, 21)]
    rows += [(2, _day(d), None, "Pessoal", "A", "B", "2", None) for d in range(15, 31)]
    rows += [(3, _day(16), None, "Negocio", "C", "D", "3", None)]
    rows += [(4, None, None, "Negocio", "C", "D", "3", None)]
    manifest = spark.createDataFrame(
        [
            (1, "AAA1", dt.datetime(2019, 1, 21), "rows"),
            (2, "AAA1", dt.datetime(2019, 2, 3), "rows"),
            (3, "BBB2", dt.datetime(2019, 1, 25), "rows"),
            (4, "BBB2", dt.datetime(2019, 2, 10), "rows"),
        ],
        MANIFEST_SCHEMA,
    )
    return refresh.RefreshInput(manifest=manifest, rows=trips(rows))


def _gold_rows(df):
    return sorted(tuple(r) for r in df.collect())


def _expected_silver():
    days = {d: ("AAA1", 1) for d in range(1, 15)}
    days.update({d: ("AAA1", 2) for d in range(15, 31)})
    return days


@pytest.mark.parametrize("period", ["delivery", "month", "all"])
def test_late_file_replaces_its_days(spark, trips, period):
    inp = _input(spark, trips)
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark, "t"))
    gold = refresh.refresh(spark, inp, lay, period=period)
    silver = layers.read_silver(spark, lay.as_layers())
    got = sorted((r.dt_refe, r.logbook, r.delivery_id) for r in silver.collect())
    want = sorted([(f"2019-01-{d:02d}", "AAA1", k) for d, (_, k) in _expected_silver().items()] + [("2019-01-16", "BBB2", 3)])
    assert got == want
    per_day = {r.dt_refe: r.qt_corr for r in gold.collect()}
    assert per_day["2019-01-16"] == 2 and per_day["2019-01-14"] == 1 and len(per_day) == 30
    assert _gold_rows(gold) == _gold_rows(layers.daily_summary(refresh.final_silver(inp)))
    # bronze holds only the latest delivery; a re-run changes nothing
    assert {r.delivery_id for r in layers.read_bronze(spark, lay.as_layers()).collect()} == {4}
    before = _gold_rows(gold)
    assert _gold_rows(refresh.refresh(spark, inp, lay, period=period)) == before


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stage", ["bronze", "silver", "gold", "journal"])
def test_restart_after_any_stage(spark, trips, stage):
    inp = _input(spark, trips)
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark, "t"))
    fired = []

    def stop(s, step):
        if s == stage and len(fired) < 2:
            fired.append(step)
            raise Stop(step)

    for _ in range(5):
        try:
            gold = refresh.refresh(spark, inp, lay, period="delivery", stop=stop)
            break
        except Stop:
            continue
    assert len(fired) == 2
    assert _gold_rows(gold) == _gold_rows(layers.daily_summary(refresh.final_silver(inp)))
    journal = spark.table(lay.journal.name)
    assert journal.count() == journal.select("delivery_id").distinct().count() == 4


def test_restart_repairs_a_write_cut_short(spark, trips):
    """A day that the interrupted step was replacing is gone, with another vehicle's trip; the restart brings it back."""
    inp = _input(spark, trips)
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark, "t"))

    def stop(stage, step):
        if stage == "silver" and step == "2019-02-01":
            shutil.rmtree(f"{lay.silver.path}/dt_refe=2019-01-16")
            raise Stop(step)

    with pytest.raises(Stop):
        refresh.refresh(spark, inp, lay, period="month", stop=stop)
    gold = refresh.refresh(spark, inp, lay, period="month")
    final = refresh.final_silver(inp)
    assert _gold_rows(gold) == _gold_rows(layers.daily_summary(final))
    columns = ["dt_refe", "logbook", "delivery_id", "distancia"]
    assert _gold_rows(layers.read_silver(spark, lay.as_layers()).select(columns)) == _gold_rows(final.select(columns))


def test_stored_partitions_do_not_grow_with_vehicles(spark, trips):
    # Made-up deliveries of 40 vehicles for the same two days.
    rows = [(i, _day(d), None, "Negocio", "A", "B", "1", None) for i in range(40) for d in (1, 2)]
    manifest = spark.createDataFrame([(i, f"V{i}", dt.datetime(2019, 1, 21), "rows") for i in range(40)], MANIFEST_SCHEMA)
    lay = refresh.RefreshLayers.in_workspace(tables.new_workspace(spark, "t"))
    refresh.refresh(spark, refresh.RefreshInput(manifest=manifest, rows=trips(rows)), lay)
    assert layers.read_silver(spark, lay.as_layers()).select("logbook", "dt_refe").distinct().count() == 80
    files = spark.table(lay.silver.name).select("_metadata.file_path").distinct().count()
    assert files <= 2 * vehicle_days.GROUPS


def test_full_refresh_equals_one_pass_result(spark, data_root):
    """Step-wise refresh over parsed rows and raw files equals the set-based final silver."""
    import os

    from tripline.plans import inputs, logbooks

    data_dir = os.path.join(data_root, "sf0.001")
    stepwise = logbooks.full_refresh(spark, data_dir)
    inp = refresh.RefreshInput(
        manifest=inputs.trip_delivery(spark, data_dir),
        rows=inputs.trip_log(spark, data_dir),
        lines=inputs.delivery_lines(spark, data_dir),
    )
    assert _gold_rows(stepwise) == _gold_rows(layers.daily_summary(refresh.final_silver(inp)))
