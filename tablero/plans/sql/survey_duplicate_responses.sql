-- Responses landed more than once, and whether all copies agree.
WITH d AS (
    SELECT survey, response_id, count(*) AS n FROM survey_responses GROUP BY ALL
    HAVING count(*) > 1
), u AS (
    SELECT survey, response_id, count(*) AS variants
    FROM (SELECT DISTINCT * FROM survey_responses) GROUP BY ALL
)
SELECT d.survey, d.response_id, d.n AS copias, u.variants = 1 AS identicas
FROM d JOIN u USING (survey, response_id)
