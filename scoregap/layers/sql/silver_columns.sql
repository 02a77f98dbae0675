-- Part of a select list: the exam columns under their Silver names.
numero_inscricao, ano, uf, tipo_escola_codigo, renda_codigo,
nota_ciencias_natureza, nota_ciencias_humanas, nota_linguagens, nota_matematica, nota_redacao, status_redacao_codigo
