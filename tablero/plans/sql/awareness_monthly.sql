-- Awareness answers of valid rate_plans responses per month, stripped and
-- longer than one character, with shares of the month (half to even).
WITH v AS (
    SELECT strftime(try_strptime(start_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS mes,
           regexp_replace(q2, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g') AS respuesta
    FROM survey_responses
    WHERE survey = 'rate_plans' AND q2 IS NOT NULL AND lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), g AS (
    SELECT mes, respuesta, count(*) AS respuestas FROM v WHERE length(respuesta) > 1 GROUP BY ALL
)
SELECT mes, respuesta, respuestas,
       round_even(respuestas * 1000.0 / sum(respuestas) OVER (PARTITION BY mes), 0) / 10 AS pct_total
FROM g
