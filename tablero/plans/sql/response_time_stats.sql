-- Per configured survey: mean, median, min and max minutes of the month's
-- plausible durations (20 s to 1 h), rounded half to even; a note when the
-- survey has no valid response in the month.
WITH s AS (
    SELECT * FROM (VALUES ('fee_simulator_lite'), ('fee_simulator'), ('fees'), ('rate_plans')) t(survey)
), v AS (
    SELECT survey, trim(duration_seconds, ' ') AS d
    FROM survey_responses
    WHERE lower(finished) IN ('verdadero', 'true', '1')
      AND coalesce(lower(status) NOT IN ('vista previa de encuesta', 'survey preview'), true)
      AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE)
          BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
), m AS (
    SELECT survey,
           CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND CAST(d AS DOUBLE) BETWEEN 20 AND 3600
                THEN CAST(round(CAST(d AS DOUBLE) * 1000) AS BIGINT) END AS ms
    FROM v
), g AS (
    SELECT survey, count(*) AS n_valid, count(ms) AS k,
           sum(ms) AS total, CAST(2 * median(ms) AS BIGINT) AS twice, min(ms) AS lo, max(ms) AS hi
    FROM m GROUP BY survey
)
SELECT s.survey,
       CAST(((10 * total) // ((60000 * k)) + CASE WHEN 2 * ((10 * total) % ((60000 * k))) > (60000 * k) OR (2 * ((10 * total) % ((60000 * k))) = (60000 * k) AND ((10 * total) // ((60000 * k))) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS promedio_min,
       CAST(((10 * twice) // (120000) + CASE WHEN 2 * ((10 * twice) % (120000)) > 120000 OR (2 * ((10 * twice) % (120000)) = 120000 AND ((10 * twice) // (120000)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS mediana_min,
       CAST(((10 * lo) // (60000) + CASE WHEN 2 * ((10 * lo) % (60000)) > 60000 OR (2 * ((10 * lo) % (60000)) = 60000 AND ((10 * lo) // (60000)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS min_min,
       CAST(((10 * hi) // (60000) + CASE WHEN 2 * ((10 * hi) % (60000)) > 60000 OR (2 * ((10 * hi) % (60000)) = 60000 AND ((10 * hi) // (60000)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS max_min,
       coalesce(k, 0) AS respuestas,
       CASE WHEN coalesce(n_valid, 0) = 0 THEN 'Sin datos de duracion' END AS nota
FROM s LEFT JOIN g USING (survey)
