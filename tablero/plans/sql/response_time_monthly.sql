-- Per survey and month: mean, median, min and max minutes of plausible
-- durations (20 s to 1 h), rounded half to even.
WITH m AS (
    SELECT survey, strftime(try_strptime(start_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS mes,
           CASE WHEN regexp_full_match(trim(duration_seconds, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND CAST(trim(duration_seconds, ' ') AS DOUBLE) BETWEEN 20 AND 3600
                THEN CAST(round(CAST(trim(duration_seconds, ' ') AS DOUBLE) * 1000) AS BIGINT) END AS ms
    FROM survey_responses
    WHERE lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT survey, mes,
       CAST(((10 * sum(ms)) // ((60000 * count(ms))) + CASE WHEN 2 * ((10 * sum(ms)) % ((60000 * count(ms)))) > (60000 * count(ms)) OR (2 * ((10 * sum(ms)) % ((60000 * count(ms)))) = (60000 * count(ms)) AND ((10 * sum(ms)) // ((60000 * count(ms)))) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS promedio_min,
       CAST(((10 * CAST(2 * median(ms) AS BIGINT)) // (120000) + CASE WHEN 2 * ((10 * CAST(2 * median(ms) AS BIGINT)) % (120000)) > 120000 OR (2 * ((10 * CAST(2 * median(ms) AS BIGINT)) % (120000)) = 120000 AND ((10 * CAST(2 * median(ms) AS BIGINT)) // (120000)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS mediana_min,
       CAST(((10 * min(ms)) // (60000) + CASE WHEN 2 * ((10 * min(ms)) % (60000)) > 60000 OR (2 * ((10 * min(ms)) % (60000)) = 60000 AND ((10 * min(ms)) // (60000)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS min_min,
       CAST(((10 * max(ms)) // (60000) + CASE WHEN 2 * ((10 * max(ms)) % (60000)) > 60000 OR (2 * ((10 * max(ms)) % (60000)) = 60000 AND ((10 * max(ms)) // (60000)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS max_min,
       count(ms) AS respuestas
FROM m GROUP BY survey, mes
