-- NPS and class shares per month and touchpoint.
WITH r AS (
    SELECT strftime(response_date, '%Y-%m') AS mes, touchpoint, count(*) AS n,
           count(*) FILTER (WHERE score >= 9) AS p,
           count(*) FILTER (WHERE score IN (7, 8)) AS u,
           count(*) FILTER (WHERE score IS NULL OR score < 7) AS d
    FROM nps_responses GROUP BY ALL
)
SELECT mes, touchpoint, n AS respuestas_totales,
       ((p * 2000 + n) // (2 * n)) / 10::DOUBLE AS pct_promotores,
       ((u * 2000 + n) // (2 * n)) / 10::DOUBLE AS pct_neutros,
       ((d * 2000 + n) // (2 * n)) / 10::DOUBLE AS pct_detractores,
       sign(p - d) * ((abs(p - d) * 2000 + n) // (2 * n)) / 10::DOUBLE AS nps
FROM r
