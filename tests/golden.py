"""A hand-written case with known results.

Eleven berthings and five cargo movements, invented for the tests, chosen so
that each row pins one rule: placeholder cells, file year against operation
year, the hidden comparison year, missing months, NULL geography, bad dates,
item fan-out, NULL item codes and orphans on either side.
"""

from __future__ import annotations

from decimal import Decimal


def _call(year, id_, port, sguf, region, start):
    return {
        "source_year": year,
        "id_atracacao": id_,
        "porto_atracacao": port,
        "sguf": sguf,
        "regiao_geografica": region,
        "data_inicio_operacao": start,
    }


PORT_CALLS = [
    _call(2021, 1, "Porto A", "CE", "Nordeste", "05/01/2021 08:00:00"),
    _call(2021, 2, "Porto B", "BA", "Nordeste", "20/01/2021 09:30:00"),
    _call(2021, 3, "Porto C", "SP", "Sudeste", "01/02/2021 10:00:00"),
    _call(2021, 4, "Porto A", "CE", "Nordeste", "01/01/2022 00:10:00"),
    _call(2022, 5, "Porto A", "CE", "Nordeste", "15/01/2022 12:00:00"),
    _call(2023, 6, "Porto A", "CE", "Nordeste", "10/01/2023 07:00:00"),
    _call(2023, 7, "Porto C", "SP", "Sudeste", "11/01/2023 07:00:00"),
    _call(2023, 8, "Porto C", "SP", "Sudeste", "02/02/2023 06:00:00"),
    _call(2023, 9, "Porto D", None, None, "03/02/2023 06:00:00"),
    _call(2023, 10, "Porto A", "CE", "Nordeste", None),
    _call(2023, 11, "Porto B", "BA", "Nordeste", "31/02/2023 00:00:00"),
]


def _times(year, id_, wait, berthed):
    return {"source_year": year, "id_atracacao": id_, "t_espera_atracacao": wait, "t_atracado": berthed}


CALL_TIMES = [
    _times(2021, 1, "1,5", "10"),
    _times(2021, 2, "Zero", "20,5"),
    _times(2021, 3, "Valor Discrepante", "8"),
    _times(2021, 4, "2", "4"),
    _times(2022, 5, "4", "6"),
    _times(2022, 7, "50", "50"),
    _times(2023, 6, "3,25", "12"),
    _times(2023, 8, "5", "Valor Discrepante"),
    _times(2023, 9, "7", "9"),
    _times(2023, 10, "1", "1"),
]


def _cargo(year, id_, call, code, gross):
    return {
        "source_year": year,
        "id_carga": id_,
        "id_atracacao": call,
        "cd_mercadoria": code,
        "vl_peso_carga_bruta": gross,
    }


CARGO = [
    _cargo(2021, 3, 2, "1201", "50"),
    _cargo(2021, 100, 1, "2601", "1000,5"),
    _cargo(2021, 101, 1, "CONT", "30"),
    _cargo(2021, 102, 2, "CONT", "12,5"),
    _cargo(2021, 103, 77, "1005", "5"),
]


def _item(year, id_, code, weight):
    return {
        "source_year": year,
        "id_carga": id_,
        "cd_mercadoria_conteinerizada": code,
        "vl_peso_carga_conteinerizada": weight,
    }


CONTAINER_ITEMS = [
    _item(2021, 101, "0801", "10,25"),
    _item(2021, 101, "0901", "15"),
    _item(2021, 102, None, None),
    _item(2021, 999, "0801", "1"),
]

TABLES = {
    "port_calls": PORT_CALLS,
    "call_times": CALL_TIMES,
    "cargo": CARGO,
    "container_items": CONTAINER_ITEMS,
}

# (scope, calls, change, mean wait, mean berthed, year, month)
EXPECTED_REPORT = {
    ("Ceará", 1, None, 1.5, 10.0, 2021, 1),
    ("Ceará", 1, -1, 3.25, 12.0, 2023, 1),
    ("Nordeste", 2, None, 0.75, 15.25, 2021, 1),
    ("Nordeste", 1, -1, 3.25, 12.0, 2023, 1),
    ("Brasil", 2, None, 0.75, 15.25, 2021, 1),
    ("Brasil", 1, None, None, 8.0, 2021, 2),
    ("Brasil", 2, 0, 3.25, 12.0, 2023, 1),
    ("Brasil", 2, 1, 6.0, 9.0, 2023, 2),
}


def _d(v):
    return None if v is None else Decimal(v)


# (id_carga, id_atracacao, cd_mercadoria, gross, net, port)
EXPECTED_CARGO = sorted(
    [
        (3, 2, "1201", _d("50"), _d("50"), "Porto B"),
        (100, 1, "2601", _d("1000.5"), _d("1000.5"), "Porto A"),
        (101, 1, "0801", _d("30"), _d("10.25"), "Porto A"),
        (101, 1, "0901", _d("30"), _d("15"), "Porto A"),
        (102, 2, None, _d("12.5"), None, "Porto B"),
        (103, 77, "1005", _d("5"), _d("5"), None),
    ],
    key=repr,
)
