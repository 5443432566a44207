"""Plans of the daily summary, and the checks that compare it with silver."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripline.operators import clean, explore
from tripline.plans import daily, layers


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_trips_are_folded_before_text_extremes_and_rollup(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    text = _plan(daily.gold_daily_summary_text_order(spark, data_dir)).splitlines()
    deepest = [line for line in text if "Aggregate" in line][-1]
    assert "HashAggregate" in deepest
    rolled = _plan(daily.calendar_rollup(spark, data_dir))
    # the rows are multiplied only once they are days
    assert "HashAggregate" in rolled[rolled.index("Expand"):]


def test_consistency_check_counts_broken_days(spark, trips):
    silver = clean.to_silver(trips([(1, f"01-0{d}-2019 10:00", None, "Negocio", "A", "B", str(d), None) for d in (1, 1, 2, 3, 4, 5)]))
    gold = layers.daily_summary(silver)

    def violations(table):
        return [r.violations for r in explore.gold_consistency(silver, table).orderBy("law").collect()]

    def changed(day, column, value):
        return gold.withColumn(column, F.when(F.col("dt_refe") == f"2019-01-0{day}", F.lit(value)).otherwise(F.col(column)))

    assert violations(gold) == [0] * 6
    assert violations(changed(1, "qt_corr", 3)) == [1, 1, 0, 0, 0, 0]
    assert violations(changed(2, "qt_corr_pess", 5)) == [0, 0, 1, 0, 0, 0]
    assert violations(changed(3, "qt_corr_reuni", 5)) == [0, 0, 0, 1, 0, 0]
    assert violations(changed(4, "vl_min_dist", 99)) == [0, 0, 0, 0, 1, 0]
    assert violations(gold.where("dt_refe != '2019-01-05'")) == [1, 0, 0, 0, 0, 1]
