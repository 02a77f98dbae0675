-- Part of a select list: a group's participants and rounded means.
count(numero_inscricao) AS qtd_participantes,
round_even(10 * sum(sciences) / count(*), 0) / 10 AS nota_media_ciencias_natureza,
round_even(10 * sum(humanities) / count(*), 0) / 10 AS nota_media_ciencias_humanas,
round_even(10 * sum(languages) / count(*), 0) / 10 AS nota_media_linguagens,
round_even(10 * sum(maths) / count(*), 0) / 10 AS nota_media_matematica,
round_even(10 * sum(essay) / count(*), 0) / 10 AS nota_media_redacao,
round_even(2 * sum(total) / count(*), 0) / 10 AS nota_media_geral
