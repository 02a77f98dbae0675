WITH silver AS (
    SELECT * REPLACE (if(tipo_escola_codigo = 1, 'Pública', tipo_escola) AS tipo_escola)
    FROM (${cleaned_candidates})
    WHERE batch_year = 2023
)
SELECT * EXCLUDE (nota_media_nao_informado) FROM (${state_gaps})
