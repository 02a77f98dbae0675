-- A list of the exam columns as delivered.
['nu_inscricao', 'nu_ano', 'sg_uf_prova', 'tp_escola', 'q006',
 'nu_nota_cn', 'nu_nota_ch', 'nu_nota_lc', 'nu_nota_mt', 'nu_nota_redacao', 'tp_status_redacao']
