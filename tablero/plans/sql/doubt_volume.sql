-- Per configured survey: doubt texts of the month's valid responses, with a
-- note when the survey has no valid response or no text.
WITH t AS (
SELECT * FROM (WITH v AS (
    SELECT survey, response_id,
           regexp_replace(CASE WHEN survey = 'fees' THEN q2 ELSE q3 END, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g') AS d,
           regexp_replace(CASE WHEN survey = 'fees' THEN q2_6_text END, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g') AS o
    FROM survey_responses
    WHERE lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE)
          BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
), parts AS (
    SELECT survey, response_id, unnest(string_split(d, ',')) AS raw,
           generate_subscripts(string_split(d, ','), 1) - 1 AS position
    FROM v WHERE survey = 'fees' AND length(d) > 2
)
SELECT survey, response_id, 'text' AS source, 0 AS position, d AS text
FROM v WHERE survey IN ('fee_simulator_lite', 'fee_simulator', 'rate_plans') AND length(d) > 5
UNION ALL
SELECT survey, response_id, 'choice', CAST(position AS INTEGER),
       regexp_replace(raw, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g')
FROM parts WHERE length(regexp_replace(raw, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g')) > 3
UNION ALL
SELECT survey, response_id, 'other', 0, o FROM v WHERE survey = 'fees' AND length(o) > 5
) x
), n AS (
    SELECT survey, count(*) AS k FROM survey_responses
    WHERE lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE)
          BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
    GROUP BY survey
), s AS (
    SELECT * FROM (VALUES ('fee_simulator_lite'), ('fee_simulator'), ('fees'), ('rate_plans')) s(survey)
), c AS (SELECT survey, count(*) AS r FROM t GROUP BY survey)
SELECT s.survey, coalesce(c.r, 0) AS respuestas,
       CASE WHEN coalesce(c.r, 0) > 0 THEN 100.0::DOUBLE END AS pct_total,
       CASE WHEN coalesce(n.k, 0) = 0 THEN 'Sin respuestas en el periodo'
            WHEN coalesce(c.r, 0) = 0 THEN 'Sin respuestas de texto' END AS nota
FROM s LEFT JOIN c USING (survey) LEFT JOIN n USING (survey)
