SELECT row_id, ano, numero_inscricao, overall_score AS nota_media FROM (${cleaned_candidates})
