-- The usable rows of `raw`, repeats included, with their scores also as exact decimals.
SELECT *,
    nota_ciencias_natureza::DECIMAL(18, 6) AS sciences,
    nota_ciencias_humanas::DECIMAL(18, 6) AS humanities,
    nota_linguagens::DECIMAL(18, 6) AS languages,
    nota_matematica::DECIMAL(18, 6) AS maths,
    nota_redacao::DECIMAL(18, 6) AS essay,
    sciences + humanities + languages + maths + essay AS total,
    total::DOUBLE / 5 AS overall_score
FROM (${parsed_rows})
WHERE is_usable
