${end_to_end_run cleaned_candidates=passing_candidates}
