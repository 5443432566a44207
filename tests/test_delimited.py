"""Delivered files bound by their own header, checked against Python's csv module."""

from __future__ import annotations

import contextlib
import csv
import io
import os
import tempfile

from tripline.functions import labels
from tripline.operators import delimited
from tripline.plans import layers
from tripline.sources import tables

# Made-up delivered files for the test: varied headers, quoting, cut-short lines.
FILES = {
    101: [
        "data_inicio;data_fim;categoria;local_inicio;local_fim;distancia;proposito",
        '01-01-2019 10:00;01-01-2019 10:30;Negocio;"Rua A; 12";Centro;5.5;Reunião',
        '01-02-2019 11:00;;Pessoal;"Dito ""Velho""";;7;',
        "01-03-2019 12:00;01-03-2019 12:10;Negocio",
        "",
    ],
    102: [
        "DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;PROPOSITO;DISTANCIA",
        "02-01-2019 08:00;02-01-2019 09:00;NEGOCIO;X;Y;Entregas;12",
    ],
    103: [
        "Data_Inicio;Data_Fim;Categoria;Local_Inicio;Local_Fim;Distancia;Proposito;Observacao",
        '03-01-2019 08:00;03-01-2019 09:00;Pessoal;X;Y;3;Compras;"nota; com ponto e vírgula"',
    ],
    104: [
        "data_inicio;data_fim;categoria;local_inicio;local_fim;distancia_km;proposito",
        "04-01-2019 08:00;04-01-2019 09:00;Negocio;X;Y;4;Reunião",
    ],
}


def _lines_df(spark):
    rows = [(k, i + 1, line) for k, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "delivery_id bigint, line_no int, line string")


def _expected_records():
    out = []
    for k, lines in FILES.items():
        header = [h.lower() for h in lines[0].split(";")]
        if not all(r in header for r in labels.REQUIRED_COLUMNS):
            continue
        for line in lines[1:]:
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line), delimiter=";", quotechar='"'))
            values = {}
            for name in labels.TEXT_COLUMNS:
                if name in header:
                    pos = header.index(name)
                    v = fields[pos] if pos < len(fields) else None
                    values[name] = v if v not in ("", None) else None
                else:
                    values[name] = None
            out.append((k, *[values[c] for c in labels.TEXT_COLUMNS]))
    return sorted(out, key=str)


def test_records_match_csv_module(spark):
    records, rejected = layers.delivered_records(_lines_df(spark))
    got = sorted((tuple(r) for r in records.collect()), key=str)
    assert got == _expected_records()
    rej = {r.delivery_id: (list(r.missing), list(r.extra)) for r in rejected.collect()}
    assert rej == {104: (["distancia"], ["distancia_km"])}


def test_ingest_stores_rejected_files_and_new_columns(spark):
    # made up for the test: the second file has a column of its own, the third lacks two
    files = {
        1: ["data_inicio;categoria;distancia;proposito", "03-04-2021 07:15;Negocio;8.5;Visita"],
        2: ["Proposito;Distancia;Motorista;Categoria;Data_Inicio", "Banco;3;Rui;Pessoal;03-05-2021 18:40"],
        3: ["data_inicio;categoria;km", "03-06-2021 09:00;Negocio;4"],
    }
    lines = spark.createDataFrame([(i, n + 1, t) for i, own in files.items() for n, t in enumerate(own)], "delivery_id long, line_no int, line string")
    lay = layers.Layers.in_workspace(tables.new_workspace(spark))
    result = layers.ingest_lines(spark, lines, lay)
    assert [(r.delivery_id, r.missing, r.extra) for r in result.rejected.collect()] == [(3, ["distancia", "proposito"], ["km"])]
    stored = layers.read_bronze(spark, lay).orderBy("delivery_id").select("delivery_id", "distancia", "motorista").collect()
    assert [tuple(r) for r in stored] == [(1, "8.5", None), (2, "3", "Rui")]
    layers.silver_clean(spark, lay)
    assert layers.read_silver(spark, lay).where("motorista = 'Rui'").count() == 1


def test_rejected_files_are_loaded_with_their_own_columns(spark):
    lay = layers.Layers.in_workspace(tables.new_workspace(spark, "t"))
    # made-up files beside the others: one has no category, one brings a column of its own
    more = [(105, 1, "data_inicio;distancia"), (105, 2, "01-01-2019 10:00;5"), (106, 1, "CATEGORIA;Data_Inicio;placa"), (106, 2, "Negocio;;P1"), (106, 3, "Negocio;;P1")]
    lines = _lines_df(spark).union(spark.createDataFrame(more, "delivery_id long, line_no int, line string"))
    layers.ingest_lines(spark, lines, lay)
    before = sorted(map(str, layers.read_bronze(spark, lay).select("delivery_id", *labels.TEXT_COLUMNS).collect()))
    for _ in range(2):
        out = layers.ingest_rejected(spark, lines, lay, ["data_inicio", "categoria"])
        assert [(r.delivery_id, r.missing) for r in out.collect()] == [(105, ["categoria"])]
        bronze = spark.table(lay.bronze.name)
        old, new = bronze.where("delivery_id < 104"), bronze.where("delivery_id >= 104")
        assert sorted(map(str, old.select("delivery_id", *labels.TEXT_COLUMNS).collect())) == before
        assert old.where("placa is not null or distancia_km is not null").count() == 0
        got = sorted((r.delivery_id, r.categoria, r.distancia, r.distancia_km, r.placa, r.data_inicio) for r in new.collect())
        assert got == [(104, "Negocio", None, "4", None, "04-01-2019 08:00"), (106, "Negocio", None, None, "P1", None), (106, "Negocio", None, None, "P1", None)]


def test_each_line_is_parsed_once(spark):
    lines, plan = _lines_df(spark), io.StringIO()
    records = delimited.parse_records(lines, delimited.file_headers(lines))
    with contextlib.redirect_stdout(plan):
        records.explain("formatted")
    assert plan.getvalue().count("from_csv") == 1


def test_fields_may_be_longer_than_the_parser_buffer(spark):
    # a made-up line with a long quoted note
    lines = [(1, 1, "observacao;categoria"), (1, 2, '"' + 'x;""' * 9000 + '";' + "z" * 30000)]
    lines = spark.createDataFrame(lines, "delivery_id long, line_no int, line string")
    record = delimited.parse_records(lines, delimited.file_headers(lines), ["observacao", "categoria"]).first()
    assert tuple(record) == (1, 'x;"' * 9000, "z" * 30000)
