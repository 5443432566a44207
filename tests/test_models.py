"""Queries without exact SQL: checked against brute force, exact values and error bounds."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pytest

from tripline.functions import labels
from tripline.operators import graph
from tripline.plans import  logbooks


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_components_of_a_long_chain(spark):
    names = [f"p{i:04d}" for i in range(400)]
    edges = spark.createDataFrame(list(zip(names, names[1:])) + [("x", "y")], "a string, b string")
    vertices = spark.createDataFrame([(n,) for n in [*names, "x", "y", "z"]], "v string")
    got = {r.v: r.component for r in graph.connected_components(vertices, edges).collect()}
    assert got == dict.fromkeys(names, "p0000") | {"x": "x", "y": "x", "z": "z"}


def test_utilization_counts_days_from_raw_files(spark):
    # A made-up vehicle with one raw file over three days that drove on one of them.
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.sql("""SELECT 1L delivery_id, 'f.csv' file_name, 'AAA1' logbook, DATE'2022-05-01' period_start, DATE'2022-05-03' period_end,
                 TIMESTAMP_NTZ'2022-05-04 00:00:00' delivered_at, 'text' payload, 1 declared_rows""").write.parquet(f"{folder}/trip_delivery.parquet")
    spark.createDataFrame([], "delivery_id long, " + ", ".join(f"{c} string" for c in labels.TEXT_COLUMNS)).write.parquet(f"{folder}/trip_log.parquet")
    lines = ["data_inicio;data_fim;categoria;local_inicio;local_fim;distancia;proposito", "05-02-2022 08:00;05-02-2022 09:00;Negocio;A;B;5;"]
    spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "delivery_id long, line_no int, line string").write.parquet(f"{folder}/delivery_lines.parquet")
    row = logbooks.vehicle_utilization_monthly(spark, folder).first()
    assert (row.month, row.covered_days, row.active_days) == ("2022-05", 3, 1)
