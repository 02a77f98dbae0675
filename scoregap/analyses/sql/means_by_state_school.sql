SELECT uf, regiao, tipo_escola, count(numero_inscricao) AS qtd_participantes,
    round_even(10 * sum(maths) / count(*), 0) / 10 AS nota_media_matematica,
    round_even(10 * sum(essay) / count(*), 0) / 10 AS nota_media_redacao,
    round_even(5 * sum(maths + essay) / count(*), 0) / 10 AS nota_media_geral
FROM (${cleaned_candidates})
WHERE regiao IS NOT NULL AND tipo_escola IS NOT NULL
GROUP BY uf, regiao, tipo_escola
