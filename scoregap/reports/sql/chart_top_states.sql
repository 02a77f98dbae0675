SELECT row_number() OVER (ORDER BY gap_privada_publica DESC NULLS LAST, uf) AS sort_position,
    uf, regiao, gap_privada_publica
FROM (${gold_school_gap})
QUALIFY sort_position <= 10
