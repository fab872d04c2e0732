-- Effort class of every answer: fold accents and case, drop other non-ASCII,
-- then the first of 'nem', 'dificil'/'dificl', 'facil'/'facl' that occurs wins.
WITH f AS (
    SELECT survey, response_id, q1,
           lower(regexp_replace(strip_accents(coalesce(q1, '')), '[^\x00-\x7F]', '', 'g')) AS t
    FROM survey_responses
)
SELECT survey, response_id, q1,
       CASE WHEN contains(t, 'nem') THEN 'Neutro'
            WHEN contains(t, 'dificil') OR contains(t, 'dificl') THEN 'Dificil'
            WHEN contains(t, 'facil') OR contains(t, 'facl') THEN 'Facil'
            ELSE 'Sin clasificar' END AS ces_class
FROM f
