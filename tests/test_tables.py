"""Stored-table semantics: save modes, partition replacement, schema growth, name/path reads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from tripline.operators import quality
from tripline.plans import layers
from tripline.sources import tables


@pytest.fixture()
def ws(spark):
    return tables.new_workspace(spark, "t")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_save_modes(spark, ws):
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(2, "b")], "k int, v string")
    name, path = ws.table("m"), ws.location("m")
    tables.write_table(a, name, path, "overwrite")
    tables.write_table(b, name, path, "append")
    tables.write_table(a, name, path, "ignore")
    with pytest.raises(AnalysisException):
        tables.write_table(a, name, path, "error")
    assert _rows(spark.table(name)) == [(1, "a"), (2, "b")]


def test_replace_exact_key_tuples(spark, ws):
    schema = "x string, k string, n int"
    name, path = ws.table("r"), ws.location("r")
    start = spark.createDataFrame([("a", "1", 1), ("a", "2", 2), ("b", "1", 3), ("b", "2", 4), ("q'o", "1", 5), (None, "1", 6)], schema)
    tables.replace_partitions(spark, start, name, path, ["x", "k"])
    batch = spark.createDataFrame([("a", "1", 10), ("b", "2", 40), ("q'o", "1", 50), (None, "1", 60)], schema)
    tables.replace_partitions(spark, batch, name, path, ["x", "k"])
    got = sorted((r.x or "", r.k, r.n) for r in spark.table(name).collect())
    assert got == sorted([("a", "1", 10), ("a", "2", 2), ("b", "1", 3), ("b", "2", 40), ("q'o", "1", 50), ("", "1", 60)])
    tables.replace_partitions(spark, batch.limit(0), name, path, ["x", "k"])
    assert spark.table(name).count() == 6


def test_touched_partitions_include_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "dt_refe string")
    assert sorted(tables.touched_partitions(df, ["dt_refe"]).collect(), key=str) == sorted([(None,), ("a",)], key=str)


def test_merge_schema_older_rows_read_null(spark, ws):
    name, path = ws.table("g"), ws.location("g")
    first = spark.createDataFrame([(1, "d1"), (2, "d2")], "n int, dt_refe string")
    tables.replace_partitions(spark, first, name, path, ["dt_refe"])
    second = spark.createDataFrame([(3, "note", "d2")], "n int, extra string, dt_refe string")
    tables.replace_partitions(spark, second, name, path, ["dt_refe"])
    got = sorted((r.n, r.extra, r.dt_refe) for r in spark.table(name).collect())
    assert got == [(1, None, "d1"), (3, "note", "d2")]


def test_read_by_path_when_name_missing(spark, ws, trips):
    from tripline.operators import clean

    silver = clean.to_silver(trips([(1, "01-01-2019 10:00", None, "Negocio", "A", "B", "5", None)]))
    tables.write_parquet(silver, ws.location("s"), "overwrite", ["dt_refe"])
    by_path = tables.read_table(spark, ws.table("not_registered"), ws.location("s"), layers.SILVER_SCHEMA)
    assert dict(by_path.dtypes)["dt_refe"] == "string"
    tables.write_table(silver, ws.table("s2"), ws.location("s2"), "overwrite", ["dt_refe"])
    by_name = tables.read_table(spark, ws.table("s2"), "/nonexistent")
    assert _rows(by_path.select(*silver.columns)) == _rows(by_name.select(*silver.columns))


def test_bronze_requires_columns_and_names_them(spark, trips):
    lay = layers.Layers.in_workspace(tables.new_workspace(spark, "t"))
    df = trips([(1, "01-01-2019 10:00")]).drop("proposito")
    with pytest.raises(quality.MissingColumnsError, match="proposito"):
        layers.ingest_rows(spark, df, lay)
    assert not spark.catalog.tableExists(lay.bronze.name)


def test_upper_case_headers_and_extra_column_reach_silver(spark, trips):
    lay = layers.Layers.in_workspace(tables.new_workspace(spark, "t"))
    raw = trips([(1, "01-01-2019 10:00", None, "Negocio", "A", "B", "5", None, "obs")])
    raw = raw.toDF(*[c.upper() for c in raw.columns]).withColumnRenamed("OBSERVACAO", "Observacao")
    layers.run_pipeline(spark, raw, lay)
    silver = layers.read_silver(spark, lay)
    assert "observacao" in silver.columns and silver.first().observacao == "obs"
    assert layers.read_gold(spark, lay).first().qt_corr == 1


def test_day_range_read_prunes_partitions_and_columns(spark, trips):
    from pyspark.sql import functions as F

    lay = layers.Layers.in_workspace(tables.new_workspace(spark, "t"))
    rows = [(1, f"01-{d:02d}-2019 10:00", None, "Negocio", "A", "B", "5", None) for d in range(1, 11)]
    layers.run_pipeline(spark, trips(rows), lay)
    silver = layers.read_silver(spark, lay).where(F.col("dt_refe").between("2019-01-03", "2019-01-04"))
    gold = layers.daily_summary(silver)
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt_refe" in plan
    assert "ReadSchema: struct<categoria:string,distancia:string,proposito:string>" in plan
    assert sorted(r.dt_refe for r in gold.collect()) == ["2019-01-03", "2019-01-04"]


def test_small_partitioned_write_starts_no_empty_tasks(spark, ws):
    sc = spark.sparkContext
    tasks, tracker = 8 * sc.defaultParallelism, sc.statusTracker()
    sc.setJobGroup("small write", "")
    try:
        with tables.session_conf(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
            tables.write_parquet(spark.range(40).selectExpr("id", "id % 20 AS part"), ws.location("p"), "overwrite", ["part"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("small write") for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) <= 2 * sc.defaultParallelism
    assert sorted(tuple(r) for r in spark.read.parquet(ws.location("p")).collect()) == [(i, i % 20) for i in range(40)]
