-- Distinct stripped awareness answers of the month's valid rate_plans
-- responses, with counts and shares rounded half to even.
WITH v AS (
    SELECT regexp_replace(q2, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g') AS respuesta
    FROM survey_responses
    WHERE survey = 'rate_plans' AND q2 IS NOT NULL
      AND lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE)
          BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
), g AS (
    SELECT respuesta, count(*) AS respuestas FROM v WHERE length(respuesta) > 1 GROUP BY 1
)
SELECT respuesta, respuestas,
       round_even(respuestas * 1000.0 / sum(respuestas) OVER (), 0) / 10 AS pct_total
FROM g
