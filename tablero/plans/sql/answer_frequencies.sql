-- Every stripped answer longer than one character to every question of the
-- month's valid responses, with its share of the survey and question.
WITH v AS (
    SELECT * FROM survey_responses
    WHERE lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE)
          BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
), cells AS (
    SELECT survey, 'Q1' AS pregunta, q1 AS valor FROM v
    UNION ALL SELECT survey, 'Q2', q2 FROM v
    UNION ALL SELECT survey, 'Q3', q3 FROM v
    UNION ALL SELECT survey, 'Q2_6_TEXT', q2_6_text FROM v
), s AS (
    SELECT survey, pregunta, regexp_replace(valor, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g') AS respuesta
    FROM cells WHERE valor IS NOT NULL
), g AS (
    SELECT survey, pregunta, respuesta, count(*) AS respuestas
    FROM s WHERE length(respuesta) > 1 GROUP BY ALL
)
SELECT survey, pregunta, respuesta, respuestas,
       round_even(respuestas * 1000.0 / sum(respuestas) OVER (PARTITION BY survey, pregunta), 0) / 10 AS pct_total
FROM g
