WITH raw AS (SELECT * FROM candidates)
SELECT row_id, ${silver_columns},
    list_count([nu_ano, tp_escola, tp_status_redacao, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao])
    - list_count([ano, tipo_escola_codigo, status_redacao_codigo, nota_ciencias_natureza, nota_ciencias_humanas,
                  nota_linguagens, nota_matematica, nota_redacao]) AS unread_fields
FROM (${parsed_rows})
