"""Streaming ingest and summary: each file once across restarts, same values as batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tripline.operators import clean
from tripline.plans import layers
from tripline.sources import tables
from tripline.streaming import daily, ingest

# Made-up delivered files for the test; file 3 lacks the purpose column and is rejected.
FILES = {
    1: ["data_inicio;data_fim;categoria;local_inicio;local_fim;distancia;proposito",
        "01-01-2019 10:00;01-01-2019 10:30;Negocio;A;B;5;Reunião",
        "01-01-2019 11:00;01-01-2019 11:30;Pessoal;B;A;7;"],
    2: ["DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;PROPOSITO;DISTANCIA",
        "01-02-2019 08:00;01-02-2019 09:00;NEGOCIO;X;Y;Entregas;12"],
    3: ["data_inicio;data_fim;categoria;local_inicio;local_fim;distancia",
        "01-03-2019 08:00;01-03-2019 09:00;Negocio;X;Y;3"],
}


def _land(folder, ids):
    for k in ids:
        with open(os.path.join(folder, f"{k}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(FILES[k]) + "\n")


def test_file_ingest_takes_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, bronze, rejected, ckpt = (os.path.join(root, n) for n in ("landing", "bronze", "rejected", "_ckpt"))
    os.makedirs(landing)
    _land(landing, [1])
    ingest.start_file_ingest(spark, landing, bronze, rejected, ckpt).awaitTermination()
    _land(landing, [2, 3])
    ingest.start_file_ingest(spark, landing, bronze, rejected, ckpt).awaitTermination()
    ingest.start_file_ingest(spark, landing, bronze, rejected, ckpt).awaitTermination()
    rows = ingest.read_ingested(spark, bronze).collect()
    assert sorted(r.delivery_id for r in rows) == [1, 1, 2]
    assert {r.delivery_id: r.distancia for r in rows if r.delivery_id == 2} == {2: "12"}
    assert [r.delivery_id for r in spark.read.parquet(rejected).collect()] == [3]


def test_mistyped_future_year_does_not_close_days(spark, trips):
    root = tables.new_workspace(spark, "t").root
    schema = None
    for month in (1, 2, 3):
        rows = [(month, f"{month:02d}-{d:02d}-2019 10:00", None, "Negocio", "A", "B", "5", None) for d in (3, 20)]
        if month == 1:
            rows.append((month, "01-21-2919 10:00", None, "Negocio", "A", "B", "5", None))
        src = trips(rows).withColumn("delivered_at", F.lit(f"2019-{month + 1:02d}-01 08:00").cast("timestamp"))
        src.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        schema = schema or src.schema
        stream = spark.readStream.schema(schema).parquet(f"{root}/landing")
        daily.start_late_trip_summary(spark, stream, f"{root}/out", f"{root}/_ckpt").awaitTermination()
    got = sorted((r.dt_refe, r.qt_corr) for r in daily.read_late_trip_summary(spark, f"{root}/out").collect())
    assert got == [("2019-01-03", 1), ("2019-01-20", 1), ("2019-02-03", 1), ("2019-02-20", 1), ("2019-03-03", 1)]


def test_daily_summary_stream_equals_batch(spark, trips):
    ws = tables.new_workspace(spark, "t")
    rows = [(1, f"01-{d % 5 + 1:02d}-2019 10:00", None, "Negocio", "A", "B", str(d), None) for d in range(40)]
    src = trips(rows)
    staged = ws.location("staged")
    src.repartition(4).write.parquet(staged)
    gold = layers.Layer(ws.table("gold"), ws.location("gold"), ("dt_refe",))
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(staged)
    for _ in range(2):
        daily.start_daily_summary(spark, stream, gold, ws.location("_ckpt")).awaitTermination()
    streamed = sorted((r.dt_refe, r.qt_corr, r.vl_avg_dist) for r in spark.table(gold.name).collect())
    batch = sorted((r.dt_refe, r.qt_corr, r.vl_avg_dist) for r in layers.daily_summary(clean.to_silver(src)).collect())
    assert streamed == batch, (streamed, batch)
