"""Archive loads that must lose nothing, and times that no time zone may shift."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from quayside.functions.parsing import parse_code, parse_decimal, parse_timestamp
from quayside.operators.scopes import Scope, scoped_totals
from quayside.plans import calls, quality
from quayside.schemas import FILE_TYPES, table_columns
from quayside.sources.delimited import read_delimited
from quayside.streaming.jobs import ingest_calls_stream
from tests.conftest import make_table, write_tables

ARCHIVE = "archive_id bigint, path string, source_year int, content binary"


def archive(spark, years, calls_in=1, cargo_in=1, rename=None, extra=""):
    """One made-up archive per year; ``rename`` changes a header, ``extra`` adds a column."""
    rows = []
    for year in years:
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
            for table, (file_type, headers) in FILE_TYPES.items():
                names = [h if h != rename else "Outro" for h in headers.values()]
                count = {"port_calls": calls_in, "cargo": cargo_in}.get(table, 1)
                lines = [";".join(f'"{n}"' for n in [*names, *([extra] if extra else [])])]
                lines += [";".join([str(k + 1)] * len(names)) for k in range(count)]
                z.writestr(f"{year}{file_type}.txt", "\n".join(lines) + "\n")
        rows.append((year, f"landing/{year}.zip", year, packed.getvalue()))
    return spark.createDataFrame(rows, ARCHIVE)


def counts(df, name):
    return {(r["table_name"], r["source_year"]): r[name] for r in df.collect()}


def test_cells_ending_in_a_line_break_do_not_parse(spark):
    row = spark.createDataFrame([("05/01/2021 08:00:00\n", "12,5\n", "5\n")], "t string, d string, c string")
    assert row.select(parse_timestamp("t"), parse_decimal("d"), parse_code("c")).first() == (None, None, None)


def test_scopes_with_one_label_are_rejected(spark):
    with pytest.raises(ValueError, match="label"):
        scoped_totals(spark.range(1), [Scope("a"), Scope("a", "id", "1")])


def test_quarantine_of_clean_rows_is_empty(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {"port_calls": [{"id_atracacao": 1, "source_year": 2021}]})
    assert quality.quarantine_bad_calls(spark, root).count() == 0


def test_small_groups_of_vessels_are_counted_closely(spark, tmp_path):
    def imo(n):
        digits = [int(c) for c in f"{900000 + n}"]
        return f"{900000 + n}{sum(d * w for d, w in zip(digits, (7, 6, 5, 4, 3, 2))) % 10}"

    rows = [
        {"id_atracacao": 100 * p + k, "source_year": 2021, "cdtup": f"P{p}", "numero_imo": imo(1000 * p + k),
         "data_inicio_operacao": "05/01/2021 08:00:00", "data_atracacao": "05/01/2021 08:00:00"}
        for p in range(60) for k in range(100)
    ]
    root = write_tables(spark, str(tmp_path), {"port_calls": rows, "call_times": []})
    got = calls.approx_distinct_vessels(spark, root).collect()
    assert len(got) == 60 and all(abs(r["vessels_approx"] - 100) <= 1 for r in got)


def test_durations_may_arrive_after_the_last_call(spark, tmp_path):
    row = {"id_atracacao": 1, "source_year": 2021, "data_atracacao": "05/01/2021 08:00:00"}
    make_table(spark, "port_calls", [row]).write.parquet(str(tmp_path / "in"))
    places = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress")
    for times, want in (([], None), ([{"id_atracacao": 1, "source_year": 2021, "t_estadia": "12,5"}], 12.5)):
        fact = ingest_calls_stream(
            spark, places[0], make_table(spark, "call_times", times), places[1], places[2]
        ).collect()
        assert len(fact) == 1 and set(table_columns("port_calls"))
        assert (fact[0]["tempo_estadia"] and float(fact[0]["tempo_estadia"])) == want


def test_delimited_files_bind_by_header(spark, tmp_path):
    headers = FILE_TYPES["call_times"][1]
    names = list(reversed(headers.items()))
    lines = [";".join(f'"{h.upper()}"' for _, h in names), ";".join("7" if c == "id_atracacao" else "" for c, _ in names)]
    (tmp_path / "times.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    row = read_delimited(spark, str(tmp_path / "times.txt"), "call_times", 2022).first()
    assert row.asDict() == dict.fromkeys(table_columns("call_times")) | {"id_atracacao": 7, "source_year": 2022}
    (tmp_path / "bad.txt").write_text(lines[0].replace("IDATRACACAO", "X") + "\n", encoding="utf-8")
    with pytest.raises(ValueError, match="IDAtracacao"):
        read_delimited(spark, str(tmp_path / "bad.txt"), "call_times", 2022)
