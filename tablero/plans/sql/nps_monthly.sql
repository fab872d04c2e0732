-- NPS of the report month: class shares and NPS rounded half away from zero
-- on exact ratios; a NULL score detracts; one row even when empty.
WITH r AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE score >= 9) AS p,
           count(*) FILTER (WHERE score IN (7, 8)) AS u,
           count(*) FILTER (WHERE score IS NULL OR score < 7) AS d
    FROM nps_responses
    WHERE CAST(response_date AS DATE) BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
)
SELECT n AS respuestas_totales,
       CASE WHEN n > 0 THEN ((p * 2000 + n) // (2 * n)) / 10::DOUBLE END AS pct_promotores,
       CASE WHEN n > 0 THEN ((u * 2000 + n) // (2 * n)) / 10::DOUBLE END AS pct_neutros,
       CASE WHEN n > 0 THEN ((d * 2000 + n) // (2 * n)) / 10::DOUBLE END AS pct_detractores,
       CASE WHEN n > 0 THEN sign(p - d) * ((abs(p - d) * 2000 + n) // (2 * n)) / 10::DOUBLE END AS nps
FROM r
