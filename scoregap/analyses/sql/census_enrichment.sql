SELECT row_id, ano, co_escola, census_id, nu_ano_censo, tp_dependencia, tp_localizacao, in_internet, qt_matriculas
FROM (${candidates_with_returns})
