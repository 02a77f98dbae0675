WITH places AS (
    SELECT uf, co_municipio_prova,
        count(*) FILTER (tipo_escola_codigo = 2) AS public_rows,
        count(*) FILTER (tipo_escola_codigo = 3) AS private_rows,
        round_even(5 * sum(maths + essay) FILTER (tipo_escola_codigo = 2) / public_rows, 0) / 10 AS nota_media_publica,
        round_even(5 * sum(maths + essay) FILTER (tipo_escola_codigo = 3) / private_rows, 0) / 10 AS nota_media_privada,
        round(nota_media_privada - nota_media_publica, 1) AS gap_privada_publica
    FROM (${cleaned_candidates})
    WHERE regiao IS NOT NULL AND regexp_full_match(co_municipio_prova, '\d{7}')
    GROUP BY uf, co_municipio_prova
)
SELECT *,
    rank() OVER (ORDER BY gap_privada_publica DESC) AS national_rank,
    rank() OVER (PARTITION BY uf ORDER BY gap_privada_publica DESC) AS state_rank,
    avg(gap_privada_publica) OVER (PARTITION BY uf) AS state_mean_gap
FROM places
WHERE public_rows > 0 AND private_rows > 0
