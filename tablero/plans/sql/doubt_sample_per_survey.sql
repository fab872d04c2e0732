-- First 300 doubt texts per survey: choices and free texts before "other"
-- texts, then start time, response id and position.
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
), st AS (
    SELECT DISTINCT survey, response_id, try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS ts
    FROM survey_responses
    WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), r AS (
    SELECT t.*, row_number() OVER (PARTITION BY t.survey ORDER BY
               CASE WHEN t.source = 'other' THEN 1 ELSE 0 END, st.ts, t.response_id, t.position) AS rank
    FROM t JOIN st USING (survey, response_id)
)
SELECT survey, CAST(rank AS INTEGER) AS rank, response_id, source, position, text
FROM r WHERE rank <= 300
