WITH earlier AS (SELECT uf, gap_privada_publica AS previous_gap FROM (${gold_school_gap})),
silver AS (${reloaded_candidates})
SELECT * FROM (${state_gaps}) LEFT JOIN earlier USING (uf)
