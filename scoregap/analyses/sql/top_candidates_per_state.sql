SELECT ano, uf, tipo_escola,
    row_number() OVER (PARTITION BY ano, uf, tipo_escola ORDER BY total DESC, row_id) AS sort_position,
    row_id, numero_inscricao, overall_score
FROM (${dated_candidates})
WHERE regiao IS NOT NULL AND tipo_escola_codigo IN (2, 3)
QUALIFY sort_position <= 10
