"""Unit cases for the column rules: day key, labels, distances and the daily measures."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripline.functions import dates, distance, measures
from tripline.operators import clean, quality
from tripline.plans import layers


def _days(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "data_inicio string")
    return {r.data_inicio: r.dt_refe for r in df.transform(clean.derive_day_key()).collect()}


def test_day_key_reads_the_month_first(spark):
    assert _days(spark, ["11-04-2022 06:05", "04-11-2022 23:59"]) == {"11-04-2022 06:05": "2022-11-04", "04-11-2022 23:59": "2022-04-11"}


def test_day_key_needs_a_padded_real_date_and_no_time(spark):
    good = ["07-09-2023 8:05", "07-09-2023 99:99", "07-09-2023", "07-09-2023T"]
    bad = ["7-9-2023 08:05", "09-31-2023 08:05", "00-10-2023", " 07-09-2023", "2023-07-09", "07/09/2023", "", None]
    assert _days(spark, good + bad) == dict.fromkeys(good, "2023-07-09") | dict.fromkeys(bad)


def test_day_key_is_added_as_last_column(spark):
    df = spark.createDataFrame([("x", "12-24-2020")], "observacao string, data_inicio string")
    assert df.transform(clean.derive_day_key()).dtypes[-1] == ("dt_refe", "string")


def test_lower_case_leaves_blanks_and_accents(spark):
    texts = ["PARTICULAR", "\tCasa ", "S\u00c3O JO\u00c3O", "SA\u0303O", ""]
    df = spark.createDataFrame([(t,) for t in texts], "proposito string")
    assert [r[0] for r in df.transform(clean.lowercase_values("proposito")).collect()] == [t.lower() for t in texts]


def test_trailing_line_break_is_no_number_and_no_time(spark):
    row = spark.createDataFrame([("5\n", "03-05-2022 10:00\n")], "d string, t string").select(distance.is_number_text(F.concat(F.lit("1"), "d")), dates.minute_timestamp("t")).first()
    assert tuple(row) == (False, None)


def test_required_columns(spark):
    df = spark.createDataFrame([("07-19-2021", "Frete")], "data_inicio string, categoria string")
    assert not quality.check_required_columns(df)
    assert quality.missing_columns(df.columns) == ["distancia", "proposito"]


def test_check_non_null(spark):
    complete = spark.createDataFrame([("a", "b", "1"), ("c", "d", "2")], "dt_refe string, categoria string, distancia string")
    assert quality.check_non_null(complete, ["dt_refe", "categoria", "distancia"])
    assert quality.check_non_null(complete.limit(0), ["dt_refe"])
    holes = complete.union(spark.createDataFrame([("e", None, "")], complete.schema))
    assert not quality.check_non_null(holes, ["dt_refe", "categoria", "distancia"])
    assert quality.check_non_null(holes, ["distancia"])


def _gold(trips_df, ordering="numeric"):
    return {r.dt_refe: r for r in layers.daily_summary(clean.to_silver(trips_df), ordering).collect()}


# Made-up trips: three on one day, with a meeting and a missing purpose, and one after midnight.
SAMPLE = [
    (7, "06-14-2022 07:10", "06-14-2022 07:40", "Negocio", "Porto", "Cais", "12.5", "Entregas"),
    (7, "06-14-2022 12:00", "06-14-2022 12:20", "NEGOCIO", "Cais", "Sede", "9", "REUNI\u00c3O"),
    (7, "06-14-2022 19:45", None, "Pessoal", "Sede", "Casa", "30.25", None),
    (8, "06-15-2022 00:05", "06-15-2022 01:50", "pessoal", "Casa", "Praia", "100", ""),
]


def test_daily_measures_by_hand(trips):
    gold = {day: tuple(row)[1:] for day, row in _gold(trips(SAMPLE)).items()}
    d = Decimal
    assert gold == {
        "2022-06-14": (3, 2, 1, d("30.25"), d("9.00"), d("17.25"), 1, 1),
        "2022-06-15": (1, 0, 1, d("100.00"), d("100.00"), d("100.00"), 0, 1),
    }


def test_text_order_compares_digits_not_values(trips):
    row = _gold(trips(SAMPLE), "text")["2022-06-14"]
    assert (row.vl_max_dist, row.vl_min_dist, row.vl_avg_dist) == (Decimal("9.00"), Decimal("12.50"), Decimal("17.25"))


@pytest.mark.parametrize("ordering", ["numeric", "text"])
@pytest.mark.parametrize("texts, longest, mean", [
    (["4", "9" * 15 + ".99"], Decimal("9" * 15 + ".99"), Decimal("500000000000002.00")),
    (["4"] * 19 + ["8" + "0" * 15], None, Decimal("400000000000003.80")),  # 16 digits: the mean fits its type, the longest doesn't
    (["4", "9" * 18], None, None),
    (["4"] * 5000 + ["9" * 25], None, None),
    (["4"] + ["9" * 60] * 20000, None, None),
])
def test_long_distances_are_numbers(trips, ordering, texts, longest, mean):
    rows = trips([(1, "03-01-2019 10:00", None, "Negocio", None, None, t, None) for t in texts])
    g = _gold(rows, ordering)["2019-03-01"]
    assert (g.qt_corr, g.vl_min_dist, g.vl_max_dist, g.vl_avg_dist) == (len(texts), Decimal("4.00"), longest, mean)
    assert rows.where(~distance.is_number_text("distancia")).isEmpty()


def test_own_labels_reach_the_summary(trips):
    silver = clean.to_silver(trips(SAMPLE), transforms=[clean.derive_day_key()])
    rows = {r.dt_refe: r for r in layers.daily_summary(silver, business=("NEGOCIO", "Pessoal")).collect()}
    assert rows["2022-06-14"].qt_corr_neg == 2


def test_numeric_order_and_unparseable_distances(trips):
    day = "03-01-2019 10:00"
    rows = [(1, day, None, "Negocio", None, None, t, None) for t in ("5", "48", "100", "5,1", " 7 ", "12.0 km", "", "N/A")]
    g = _gold(trips(rows))["2019-03-01"]
    assert g.qt_corr == 8
    assert (g.vl_max_dist, g.vl_min_dist) == (Decimal("100.00"), Decimal("5.00"))
    assert g.vl_avg_dist == Decimal("40.00")


def test_text_order_extreme_that_is_not_a_number_gives_null(trips):
    day = "03-01-2019 10:00"
    rows = [(1, day, None, "Negocio", None, None, t, None) for t in ("5", "N/A", " 7")]
    g = _gold(trips(rows), "text")["2019-03-01"]
    assert g.vl_max_dist is None
    assert g.vl_min_dist == Decimal("7.00")


def test_mean_is_exact_and_rounds_half_up(trips):
    day = "03-02-2019 10:00"
    rows = [(1, day, None, "Negocio", None, None, "0.01", None)] * 10_000 + [(1, day, None, "Negocio", None, None, "0", None)] * 10_001
    assert _gold(trips(rows))["2019-03-02"].vl_avg_dist == Decimal("0.00")
    half = [(1, day, None, "Negocio", None, None, "0.005", None)]
    assert _gold(trips(half))["2019-03-02"].vl_avg_dist == Decimal("0.01")
    neg = [(1, day, None, "Negocio", None, None, "-0.005", None)]
    assert _gold(trips(neg))["2019-03-02"].vl_avg_dist == Decimal("-0.01")


def test_labels_are_exact_after_lower_case(trips):
    day = "03-03-2019 08:00"
    cats = ["Negócio", "negocio", " negocio", "PESSOAL", "Outro", ""]
    # precomposed upper case, no accent, decomposed, trailing blank
    purposes = [None, "", "REUNI\u00c3O", "Reuniao", "Reunia\u0303o", "Reuni\u00e3o "]
    rows = [(1, day, None, c, None, None, "1", p) for c, p in zip(cats, purposes)]
    g = _gold(trips(rows))["2019-03-03"]
    assert (g.qt_corr, g.qt_corr_neg, g.qt_corr_pess) == (6, 1, 1)
    assert (g.qt_corr_reuni, g.qt_corr_nao_reuni) == (1, 4)


def test_silver_drops_only_null_required_fields(trips):
    rows = [
        (1, "03-04-2019 08:00", None, "Negocio", None, None, "1", None),
        (1, "03-04-2019 08:00", None, "", None, None, "", None),
        (1, None, None, "Negocio", None, None, "1", None),
        (1, "03-04-2019 08:00", None, None, None, None, "1", None),
        (1, "03-04-2019 08:00", None, "Negocio", None, None, None, None),
    ]
    df = trips(rows)
    silver = clean.to_silver(df)
    flagged = clean.flag_incomplete_rows(clean.transform_chain(df, clean.silver_transforms()))
    assert silver.count() == 2
    assert flagged.count() == 3
    assert silver.count() + flagged.count() == df.count()


def test_measures_count_columns_are_zero_not_null(trips):
    rows = [(1, "03-05-2019 08:00", None, "Outro", None, None, "x", None)]
    g = _gold(trips(rows))["2019-03-05"]
    assert (g.qt_corr_neg, g.qt_corr_pess, g.qt_corr_reuni, g.qt_corr_nao_reuni) == (0, 0, 0, 0)
    assert g.vl_avg_dist is None and g.vl_max_dist is None


def test_gold_plan_is_one_shuffle_without_python(trips):
    gold = layers.daily_summary(clean.to_silver(trips(SAMPLE)))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_measure_helpers_roundtrip(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), (None,)], "distancia string")
    out = measures.prepare_measures(df).select(F.round(F.col(measures.DIST), 2).alias("r")).collect()
    assert [r.r for r in out] == [Decimal("1.01"), Decimal("-1.01"), None]


def test_minutes_need_a_real_day_and_time(spark):
    good = ["02-29-2020 23:59", "12-31-2019 00:00"]
    bad = ["02-29-2019 10:00", "01-01-2019 24:00", "01-01-2019 10:60", "01-01-2019 9:00", "01-01-2019 10:00:00", "01-01-2019", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", dates.minute_timestamp("t").cast("string")).collect()
    assert {t: m for t, m in rows if m} == {"02-29-2020 23:59": "2020-02-29 23:59:00", "12-31-2019 00:00": "2019-12-31 00:00:00"}
