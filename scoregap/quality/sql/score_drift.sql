WITH scores AS (
    SELECT * FROM (SELECT batch_year, COLUMNS('^nota_') FROM (${cleaned_candidates}))
    UNPIVOT (score FOR subject IN (COLUMNS(* EXCLUDE (batch_year))))
), batches AS (
    SELECT batch_year, subject, count(*) AS row_count, lag(batch_year) OVER in_turn AS previous_year,
        avg(score) - lag(avg(score)) OVER in_turn AS mean_change
    FROM scores
    GROUP BY batch_year, subject
    WINDOW in_turn AS (PARTITION BY subject ORDER BY batch_year)
), pooled AS (
    SELECT b.batch_year, b.subject, score, (s.batch_year = b.batch_year)::INT AS now, 1 - now AS earlier
    FROM batches AS b JOIN scores AS s ON s.subject = b.subject AND s.batch_year IN (b.batch_year, b.previous_year)
    WHERE previous_year IS NOT NULL
), gaps AS (
    SELECT batch_year, subject,
        abs(sum(now) OVER below / sum(now) OVER pair - sum(earlier) OVER below / sum(earlier) OVER pair) AS gap
    FROM pooled
    WINDOW pair AS (PARTITION BY batch_year, subject), below AS (PARTITION BY batch_year, subject ORDER BY score)
)
SELECT batches.*, max(gap) AS max_share_gap FROM batches LEFT JOIN gaps USING (batch_year, subject) GROUP BY ALL
