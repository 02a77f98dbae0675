WITH years AS (SELECT DISTINCT batch_year FROM candidates)
SELECT 'bronze' AS layer_name, batch_year, count(*) AS row_count, NULL::VARCHAR AS exam_years
FROM candidates
GROUP BY ROLLUP (batch_year)
UNION ALL
SELECT 'silver', batch_year, count(row_id), nullif(array_to_string(list_sort(list_distinct(list(ano))), ','), '')
FROM years LEFT JOIN (${cleaned_candidates}) USING (batch_year)
GROUP BY ROLLUP (batch_year)
UNION ALL
SELECT 'gold_nota_media_por_renda', NULL, count(*), NULL FROM (${gold_income_scores})
UNION ALL
SELECT 'gold_publica_vs_privada_uf', NULL, count(*), NULL FROM (${gold_school_gap})
UNION ALL
SELECT 'gold_evolucao_gap_anual', NULL, count(*), NULL FROM (${gold_yearly_gaps})
