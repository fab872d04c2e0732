-- NPS of the report month and of the month before; two rows always.
WITH b AS (SELECT CAST('{month}-01' AS DATE) AS m0),
periods AS (
    SELECT 'Mes actual' AS periodo, m0 AS fecha_inicio,
           CAST(m0 + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS fecha_fin FROM b
    UNION ALL
    SELECT 'Mes anterior', CAST(m0 - INTERVAL 1 MONTH AS DATE), CAST(m0 - INTERVAL 1 DAY AS DATE) FROM b
), r AS (
    SELECT periodo, fecha_inicio, fecha_fin,
           count(response_id) AS n,
           count(response_id) FILTER (WHERE score >= 9) AS p,
           count(response_id) FILTER (WHERE score IN (7, 8)) AS u,
           count(response_id) FILTER (WHERE response_id IS NOT NULL AND (score IS NULL OR score < 7)) AS d
    FROM periods LEFT JOIN nps_responses
         ON CAST(response_date AS DATE) BETWEEN fecha_inicio AND fecha_fin
    GROUP BY ALL
)
SELECT periodo, fecha_inicio, fecha_fin, n AS respuestas_totales,
       CASE WHEN n > 0 THEN ((p * 2000 + n) // (2 * n)) / 10::DOUBLE END AS pct_promotores,
       CASE WHEN n > 0 THEN ((u * 2000 + n) // (2 * n)) / 10::DOUBLE END AS pct_neutros,
       CASE WHEN n > 0 THEN ((d * 2000 + n) // (2 * n)) / 10::DOUBLE END AS pct_detractores,
       CASE WHEN n > 0 THEN sign(p - d) * ((abs(p - d) * 2000 + n) // (2 * n)) / 10::DOUBLE END AS nps
FROM r
