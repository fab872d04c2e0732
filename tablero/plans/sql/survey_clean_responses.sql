-- Valid responses of the month with each survey's columns mapped to roles.
SELECT survey, response_id,
       CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS start_ts,
       q1 AS ces,
       CASE WHEN survey = 'fees' THEN q2 ELSE q3 END AS doubts,
       CASE WHEN survey = 'fees' THEN q2_6_text END AS other_text,
       CASE WHEN survey = 'rate_plans' THEN q2 END AS awareness,
       duration_seconds AS duration
FROM survey_responses
WHERE lower(finished) IN ('verdadero', 'true', '1')
  AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
  AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE)
      BETWEEN CAST('{month}-01' AS DATE)
      AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
