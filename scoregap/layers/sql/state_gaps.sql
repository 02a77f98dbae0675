-- The state table of `silver`.
WITH types AS (
    SELECT uf, regiao, tipo_escola, round_even(5 * sum(maths + essay) / count(*), 0) AS tenths
    FROM silver
    WHERE regiao IS NOT NULL AND tipo_escola IS NOT NULL
    GROUP BY ALL
)
SELECT uf, regiao,
    max(tenths) FILTER (tipo_escola = 'Não informado') / 10 AS nota_media_nao_informado,
    max(tenths) FILTER (tipo_escola = 'Privada') / 10 AS nota_media_privada,
    max(tenths) FILTER (tipo_escola = 'Pública') / 10 AS nota_media_publica,
    round(nota_media_privada - nota_media_publica, 1) AS gap_privada_publica
FROM types
GROUP BY uf, regiao
