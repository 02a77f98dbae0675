-- The cleaned candidates, each with the census return in force.
SELECT silver.*, census.* EXCLUDE (co_escola)
FROM (${cleaned_candidates}) AS silver
LEFT JOIN school_census AS census ON silver.co_escola = census.co_escola AND nu_ano_censo <= ano
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY nu_ano_censo DESC, census_id DESC) = 1
