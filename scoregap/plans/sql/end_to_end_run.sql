SELECT 'gold_nota_media_por_renda' AS gold_table, faixa_renda AS row_key, measure_name, measure_value
FROM (${gold_income_scores})
UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(* EXCLUDE (faixa_renda))))
UNION ALL
SELECT 'gold_publica_vs_privada_uf', uf, measure_name, measure_value
FROM (${gold_school_gap})
UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(* EXCLUDE (uf, regiao))))
UNION ALL
SELECT 'gold_evolucao_gap_anual', ano::VARCHAR, measure_name, measure_value
FROM (${gold_yearly_gaps})
UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(* EXCLUDE (ano))))
