-- The Silver rows that go on to Gold, and the rows of each Gold table.
SELECT 'silver_consolidado' AS layer_name, count(*) AS row_count FROM (${cleaned_candidates})
UNION ALL
SELECT 'gold_nota_media_por_renda', count(*) FROM (${gold_income_scores})
UNION ALL
SELECT 'gold_publica_vs_privada_uf', count(*) FROM (${gold_school_gap})
UNION ALL
SELECT 'gold_evolucao_gap_anual', count(*) FROM (${gold_yearly_gaps})
