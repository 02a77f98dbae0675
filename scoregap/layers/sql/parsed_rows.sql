-- Every row of `raw`, with its exam columns also under their Silver names and types, and with its labels.
WITH numbers AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                      AND isfinite(TRY_CAST(cell AS DOUBLE))
                 THEN TRY_CAST(cell AS DOUBLE) END
            FOR cell IN [nu_ano, tp_escola, tp_status_redacao,
                         nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao]
        ] AS number
    FROM raw
), typed AS (
    SELECT * EXCLUDE (number),
        nu_inscricao AS numero_inscricao,
        if(number[1] = floor(number[1]), TRY_CAST(number[1] AS BIGINT), NULL) AS ano,
        sg_uf_prova AS uf,
        if(number[2] = floor(number[2]), TRY_CAST(number[2] AS BIGINT), NULL) AS tipo_escola_codigo,
        q006 AS renda_codigo,
        number[4] AS nota_ciencias_natureza,
        number[5] AS nota_ciencias_humanas,
        number[6] AS nota_linguagens,
        number[7] AS nota_matematica,
        number[8] AS nota_redacao,
        if(number[3] = floor(number[3]), TRY_CAST(number[3] AS BIGINT), NULL) AS status_redacao_codigo,
        list_count(number[4:8]) = 5 AS has_all_scores,
        has_all_scores AND status_redacao_codigo IS NOT DISTINCT FROM 1 AS is_usable
    FROM numbers
), incomes (renda_codigo, ordem_renda, band, renda_descricao) AS (
    VALUES
        ('A', 1, 'Baixa renda', 'Nenhuma renda'),
        ('B', 1, 'Baixa renda', 'Até R$ 1.320,00'),
        ('C', 1, 'Baixa renda', 'De R$ 1.320,01 até R$ 1.980,00'),
        ('D', 2, 'Média-baixa renda', 'De R$ 1.980,01 até R$ 2.640,00'),
        ('E', 2, 'Média-baixa renda', 'De R$ 2.640,01 até R$ 3.300,00'),
        ('F', 2, 'Média-baixa renda', 'De R$ 3.300,01 até R$ 3.960,00'),
        ('G', 2, 'Média-baixa renda', 'De R$ 3.960,01 até R$ 5.280,00'),
        ('H', 3, 'Média renda', 'De R$ 5.280,01 até R$ 6.600,00'),
        ('I', 3, 'Média renda', 'De R$ 6.600,01 até R$ 7.920,00'),
        ('J', 3, 'Média renda', 'De R$ 7.920,01 até R$ 9.240,00'),
        ('K', 3, 'Média renda', 'De R$ 9.240,01 até R$ 10.560,00'),
        ('L', 4, 'Média-alta renda', 'De R$ 10.560,01 até R$ 11.880,00'),
        ('M', 4, 'Média-alta renda', 'De R$ 11.880,01 até R$ 13.200,00'),
        ('N', 4, 'Média-alta renda', 'De R$ 13.200,01 até R$ 15.840,00'),
        ('O', 5, 'Alta renda', 'De R$ 15.840,01 até R$ 19.800,00'),
        ('P', 5, 'Alta renda', 'De R$ 19.800,01 até R$ 26.400,00'),
        ('Q', 5, 'Alta renda', 'Mais de R$ 26.400,00')
)
SELECT * EXCLUDE (band),
    coalesce(band, 'Não informado') AS faixa_renda,
    CASE tipo_escola_codigo WHEN 1 THEN 'Não informado' WHEN 2 THEN 'Pública' WHEN 3 THEN 'Privada' END AS tipo_escola
FROM typed
LEFT JOIN incomes USING (renda_codigo)
LEFT JOIN states USING (uf)
