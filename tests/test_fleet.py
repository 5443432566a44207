"""Overlapping trips and vehicles in use, against minute-by-minute counts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tripline.plans import fleet


def _made_up_trips(n: int = 150) -> list[tuple]:
    """Random trips of four vehicles, made up for the test: copies, trips past midnight,
    ends before starts and a time that doesn't exist among them."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        start = datetime(2019, 5, 1) + timedelta(minutes=rng.randrange(3 * 1440))
        end = start + timedelta(minutes=rng.choice([-5, 0, 7, 20, 45, 300, 1500]))
        text = [t.strftime("%m-%d-%Y %H:%M") for t in (start, end)]
        rows.append((f"v{rng.randrange(4)}", i, *text))
    return [*rows, *rows[:20], ("v1", n, "05-01-2019 25:00", "05-02-2019 10:00"), ("v2", n + 1, None, None)]


def _valid(rows):
    out = []
    for book, delivery, start, end in sorted(set(r for r in rows if r[2])):
        try:
            a, b = (datetime.strptime(t, "%m-%d-%Y %H:%M") for t in (start, end))
        except ValueError:
            continue
        if a < b:
            out.append((book, delivery, a, b))
    return out


def _silver(spark, rows):
    return spark.createDataFrame(rows, "logbook string, delivery_id long, data_inicio string, data_fim string")


def test_overlaps_match_pairwise_comparison(spark):
    rows = _made_up_trips()
    trips = _valid(rows)
    want = Counter()
    for x in trips:
        want[x[1]] = sum(x is not y and x[0] == y[0] and x[2] < y[3] and y[2] < x[3] for y in trips)
    got = {r.delivery_id: r.overlaps for r in fleet.trips_with_overlaps(_silver(spark, rows)).collect()}
    assert got == {k: v for k, v in want.items() if v}


def test_peak_matches_count_of_every_minute(spark):
    rows = _made_up_trips()
    used = defaultdict(set)
    for book, _, start, end in _valid(rows):
        while start < end:
            used[start].add(book)
            start += timedelta(minutes=1)
    want = {}
    for minute in sorted(used):
        day = minute.strftime("%Y-%m-%d")
        if len(used[minute]) > want.get(day, (0, ""))[0]:
            want[day] = len(used[minute]), minute.strftime("%H:%M")
    assert {r.day: (r.peak, r.peak_at) for r in fleet.peak_in_use(_silver(spark, rows)).collect()} == want


def test_no_trips(spark):
    empty = _silver(spark, [])
    assert fleet.peak_in_use(empty).count() == fleet.trips_with_overlaps(empty).count() == 0
