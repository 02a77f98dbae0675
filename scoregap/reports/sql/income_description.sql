WITH raw AS (SELECT * FROM candidates)
SELECT row_id, renda_codigo, renda_descricao, faixa_renda, ordem_renda::BIGINT AS ordem_renda FROM (${parsed_rows})
