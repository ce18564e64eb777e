"""Column lists of the input tables and of the two facts.

Each input table is described once: its columns in the table form used by
this package and the header each one carries in the original yearly files.
Binding is always by header name, never by position, because the column
order of the files changes between years.
"""

from __future__ import annotations

# Original headers of the berthing file, in the order of the fact, with the
# column name used for each in this package.
PORT_CALL_HEADERS = {
    "id_atracacao": "IDAtracacao",
    "cdtup": "CDTUP",
    "id_berco": "IDBerco",
    "berco": "Berço",
    "porto_atracacao": "Porto Atracação",
    "apelido_instalacao_portuaria": "Apelido Instalação Portuária",
    "complexo_portuario": "Complexo Portuário",
    "tipo_da_autoridade_portuaria": "Tipo da Autoridade Portuária",
    "data_atracacao": "Data Atracação",
    "data_chegada": "Data Chegada",
    "data_desatracacao": "Data Desatracação",
    "data_inicio_operacao": "Data Início Operação",
    "data_termino_operacao": "Data Término Operação",
    "tipo_de_operacao": "Tipo de Operação",
    "tipo_de_navegacao_da_atracacao": "Tipo de Navegação da Atracação",
    "nacionalidade_do_armador": "Nacionalidade do Armador",
    "flag_mc_operacao_atracacao": "FlagMCOperacaoAtracacao",
    "terminal": "Terminal",
    "municipio": "Município",
    "uf": "UF",
    "sguf": "SGUF",
    "regiao_geografica": "Região Geográfica",
    "numero_capitania": "Nº da Capitania",
    "numero_imo": "Nº do IMO",
}

# Original headers of the durations file.
CALL_TIME_HEADERS = {
    "id_atracacao": "IDAtracacao",
    "t_espera_atracacao": "TEsperaAtracacao",
    "t_espera_inicio_op": "TesperaInicioOp",
    "t_operacao": "TOperacao",
    "t_espera_desatracacao": "TEsperaDesatracacao",
    "t_atracado": "TAtracado",
    "t_estadia": "TEstadia",
}

# Original headers of the cargo file.
CARGO_HEADERS = {
    "id_carga": "IDCarga",
    "id_atracacao": "IDAtracacao",
    "origem": "Origem",
    "destino": "Destino",
    "cd_mercadoria": "CDMercadoria",
    "tipo_operacao_da_carga": "Tipo Operação da Carga",
    "carga_geral_acondicionamento": "Carga Geral Acondicionamento",
    "conteiner_estado": "ConteinerEstado",
    "tipo_navegacao": "Tipo Navegação",
    "flag_autorizacao": "FlagAutorizacao",
    "flag_cabotagem": "FlagCabotagem",
    "flag_cabotagem_movimentacao": "FlagCabotagemMovimentacao",
    "flag_conteiner_tamanho": "FlagConteinerTamanho",
    "flag_transporte_via_interioir": "FlagTransporteViaInterioir",
    "percurso_transporte_em_vias_interiores": "Percurso Transporte em vias Interiores",
    "percurso_transporte_interiores": "Percurso Transporte Interiores",
    "st_natureza_carga": "STNaturezaCarga",
    "stsh2": "STSH2",
    "stsh4": "STSH4",
    "natureza_da_carga": "Natureza da Carga",
    "sentido": "Sentido",
    "teu": "TEU",
    "qt_carga": "QTCarga",
    "vl_peso_carga_bruta": "VLPesoCargaBruta",
}

# Original headers of the container-items file.
CONTAINER_ITEM_HEADERS = {
    "id_carga": "IDCarga",
    "cd_mercadoria_conteinerizada": "CDMercadoriaConteinerizada",
    "vl_peso_carga_conteinerizada": "VLPesoCargaConteinerizada",
}

# File type (the member name without its year prefix and extension) of each
# input table, and the header map that binds it.
FILE_TYPES = {
    "port_calls": ("Atracacao", PORT_CALL_HEADERS),
    "call_times": ("TemposAtracacao", CALL_TIME_HEADERS),
    "cargo": ("Carga", CARGO_HEADERS),
    "container_items": ("Carga_Conteinerizada", CONTAINER_ITEM_HEADERS),
}

INPUT_TABLES = tuple(FILE_TYPES)

# Integer identifier columns of each input table; every other column is text.
ID_COLUMNS = {
    "port_calls": ("id_atracacao",),
    "call_times": ("id_atracacao",),
    "cargo": ("id_carga", "id_atracacao"),
    "container_items": ("id_carga",),
}


def table_columns(table: str) -> list[str]:
    """Columns of an input table in its table form: ids, ``source_year``, text."""
    headers = FILE_TYPES[table][1]
    ids = ID_COLUMNS[table]
    first = [ids[0], "source_year"]
    return first + [c for c in headers if c not in first]


TIMESTAMP_COLUMNS = (
    "data_atracacao",
    "data_chegada",
    "data_desatracacao",
    "data_inicio_operacao",
    "data_termino_operacao",
)

CODE_COLUMNS = ("nacionalidade_do_armador", "flag_mc_operacao_atracacao")

# Duration columns of the fact and the durations-table column each comes from.
DURATION_COLUMNS = {
    "tempo_espera_atracacao": "t_espera_atracacao",
    "tempo_espera_inicio_operacao": "t_espera_inicio_op",
    "tempo_operacao": "t_operacao",
    "tempo_espera_desatracacao": "t_espera_desatracacao",
    "tempo_atracado": "t_atracado",
    "tempo_estadia": "t_estadia",
}

CARGO_MEASURES = ("teu", "qt_carga", "vl_peso_carga_bruta")

PORT_CALL_FACT_COLUMNS = (
    [
        "id_atracacao",
        "cdtup",
        "id_berco",
        "berco",
        "porto_atracacao",
        "apelido_instalacao_portuaria",
        "complexo_portuario",
        "tipo_da_autoridade_portuaria",
        *TIMESTAMP_COLUMNS,
        "ano_inicio_operacao",
        "mes_inicio_operacao",
        "tipo_de_operacao",
        "tipo_de_navegacao_da_atracacao",
        *CODE_COLUMNS,
        "terminal",
        "municipio",
        "uf",
        "sguf",
        "regiao_geografica",
        "numero_capitania",
        "numero_imo",
    ]
    + list(DURATION_COLUMNS)
    + ["source_year"]
)

CARGO_FACT_COLUMNS = (
    [c for c in CARGO_HEADERS]
    + ["ano_inicio_operacao", "mes_inicio_operacao", "porto_atracacao", "sguf", "peso_liquido"]
    + ["source_year"]
)

# Declared database column types of the facts (Spark SQL type names).
FACT_TYPES = {
    **{c: "string" for c in PORT_CALL_FACT_COLUMNS},
    **{c: "string" for c in CARGO_FACT_COLUMNS},
    "id_atracacao": "bigint",
    "id_carga": "bigint",
    **{c: "timestamp_ntz" for c in TIMESTAMP_COLUMNS},
    "ano_inicio_operacao": "int",
    "mes_inicio_operacao": "int",
    **{c: "int" for c in CODE_COLUMNS},
    **{c: "decimal(24,8)" for c in DURATION_COLUMNS},
    **{c: "decimal(24,8)" for c in CARGO_MEASURES},
    "peso_liquido": "decimal(24,8)",
    "source_year": "int",
}

PORT_CALL_FACT = "atracacao_fato"
CARGO_FACT = "carga_fato"
