-- Bronze of the typed delivery, without the time and the fingerprint.
SELECT row_id, batch_year, nu_inscricao, nu_ano::VARCHAR AS nu_ano, sg_uf_prova, tp_escola::VARCHAR AS tp_escola, q006,
    COLUMNS('nu_nota_')::VARCHAR,
    tp_status_redacao::VARCHAR AS tp_status_redacao,
    'sintetico_dev' AS _source
FROM typed_candidates
