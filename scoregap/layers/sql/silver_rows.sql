-- Silver of `raw`.
SELECT * FROM (${usable_rows})
QUALIFY row_id = min(row_id) OVER (PARTITION BY batch_year, numero_inscricao)
