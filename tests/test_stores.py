"""Lake and database kept equal, differences between tables, and files read exactly."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from quayside.operators.history import FactHistory
from quayside.plans.reports import monthly_report
from quayside.schemas import FILE_TYPES, table_columns
from quayside.sources.delimited import read_delimited, read_year_files
from tests.test_loads_and_time import counts

#: A made-up login for the embedded database.
LOGIN = {"user": "porto", "password": "made-up", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def outcomes(spark, folder):
    return [r.outcome for r in spark.read.parquet(f"{folder}/_runs").orderBy("begun").collect()]


def test_cells_of_unpacked_files_stay_as_they_are(spark, tmp_path):
    headers = FILE_TYPES["port_calls"][1]
    cells = {"id_atracacao": "007", "terminal": '"ab"', "berco": ' "x', "municipio": "a\tb ", "uf": '"'}
    for year, names in ((2021, list(headers)), (2022, list(reversed(headers)))):
        folder = tmp_path / str(year)
        folder.mkdir()
        head = ";".join(f'"{headers[c]}"' for c in names) + (';"Ano"' if year == 2022 else "")
        line = ";".join(cells.get(c, "") for c in names) + (";9" if year == 2022 else "")
        (folder / f"{year}Atracacao.txt").write_bytes(f"﻿{head}\r\n{line}\r\n{line}\r\n".encode())
    got = read_year_files(spark, str(tmp_path)).collect()
    want = dict.fromkeys(table_columns("port_calls")) | cells | {"id_atracacao": 7}
    assert Counter(r.source_year for r in got) == {2021: 2, 2022: 2}
    assert all(r.asDict() == want | {"source_year": r.source_year} for r in got)
    (tmp_path / "2021" / "2021Atracacao.txt").write_text('"Terminal"\nx\n', encoding="utf-8")
    with pytest.raises(ValueError, match="IDAtracacao"):
        read_year_files(spark, str(tmp_path))


def test_unpacked_files_may_each_have_other_columns(spark, tmp_path):
    names = list(FILE_TYPES["call_times"][1].values())
    for n in range(800):
        folder = tmp_path / str(n)
        folder.mkdir()
        line = ";".join([str(n)] * (len(names) + 1))
        (folder / "2022TemposAtracacao.txt").write_text(";".join([*names, f"extra {n}"]) + f"\n{line}\n", encoding="utf-8")
    got = read_year_files(spark, str(tmp_path), "TemposAtracacao").collect()
    assert sorted(r.id_atracacao for r in got) == list(range(800))


def test_a_large_file_is_read_once_however_it_is_split(spark, tmp_path):
    names = list(FILE_TYPES["call_times"][1].items())
    lines = [";".join(f'"{h}"' for _, h in names)] + [";".join([str(k)] * len(names)) for k in range(20_000)]
    (tmp_path / "2023TemposAtracacao.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        rows = read_delimited(spark, str(tmp_path), "call_times")
        assert rows.rdd.getNumPartitions() > 5
        assert sorted(r.id_atracacao for r in rows.select("id_atracacao").collect()) == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_history_gives_back_every_delivery(spark, tmp_path):
    schema = "year int, id long, a string"
    deliveries = [
        [(1, 1, "x"), (1, 1, "x"), (1, 2, None), (1, 3, "z")],
        [(1, 1, "x"), (1, 2, None), (1, 4, "n")],
        [(1, 1, "x"), (1, 1, "x"), (1, 2, None), (1, 3, "z")],
    ]
    history = FactHistory(spark, str(tmp_path), ["year", "id"])
    for number in (1, 2, 3, 3):  # the latest one twice
        history.record(spark.createDataFrame(deliveries[number - 1], schema), number)
    for number, rows in enumerate(deliveries, 1):
        assert Counter(map(tuple, history.as_of(number).collect())) == Counter(rows)
    assert {tuple(r)[1:] for r in history.versions().collect()} == {
        (1, 1, 1, 2), (1, 2, 2, 1), (1, 3, None, 2), (2, 1, None, 1), (3, 1, 1, 1), (3, 3, None, 1), (4, 2, 2, 1),
    }
