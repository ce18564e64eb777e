-- Monthly berthings of Ceará, the Nordeste region and the country.
-- The fact is read once: berthings are counted by place and month, the three
-- scopes add those counts up, and the change compares a scope's month with
-- the same month of the latest earlier year that has berthings.
WITH places AS (
    SELECT ano_inicio_operacao AS ano, mes_inicio_operacao AS mes, sguf, regiao_geografica,
           count(*) AS calls,
           sum(tempo_espera_atracacao) AS waited, count(tempo_espera_atracacao) AS with_wait,
           sum(tempo_atracado) AS berthed, count(tempo_atracado) AS with_berthed
    FROM atracacao_fato
    WHERE ano_inicio_operacao IS NOT NULL
    GROUP BY ALL
),
scoped AS (
    SELECT 'Ceará' AS localidade, * FROM places WHERE sguf = 'CE'
    UNION ALL
    SELECT 'Nordeste', * FROM places WHERE regiao_geografica = 'Nordeste'
    UNION ALL
    SELECT 'Brasil', * FROM places
),
months AS (
    SELECT localidade, ano, mes, sum(calls) AS calls,
           try_divide(CAST(sum(waited) AS DOUBLE), sum(with_wait)) AS mean_wait,
           try_divide(CAST(sum(berthed) AS DOUBLE), sum(with_berthed)) AS mean_berthed
    FROM scoped
    GROUP BY localidade, ano, mes
),
compared AS (
    SELECT *, calls - lag(calls) OVER same_month AS change
    FROM months
    WINDOW same_month AS (PARTITION BY localidade, mes ORDER BY ano)
)
SELECT localidade,
       calls AS numero_de_atracacoes,
       change AS variacao_num_atracacao_ano_anterior,
       mean_wait AS tempo_medio_de_espera,
       mean_berthed AS tempo_medio_atracado,
       CAST(ano AS INT) AS ano_inicio_operacao,
       CAST(mes AS INT) AS mes_inicio_operacao
FROM compared
WHERE ano IN (2021, 2023)
