-- One row for each score of each cleaned candidate that states an exam year.
SELECT * FROM (${dated_candidates}) UNPIVOT (score FOR subject IN (COLUMNS('^nota_')))
