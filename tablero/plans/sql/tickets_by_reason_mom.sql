-- Tickets per reason in the month and the month before, with the difference.
WITH b AS (
    SELECT CAST('{month}-01' AS DATE) AS m0,
           CAST(CAST('{month}-01' AS DATE) - INTERVAL 1 MONTH AS DATE) AS p0,
           CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS m1
), r AS (
    SELECT t.motivo, CAST(t.created_at AS DATE) >= b.m0 AS cur
    FROM support_tickets t, b
    WHERE CAST(t.created_at AS DATE) BETWEEN b.p0 AND b.m1
)
SELECT motivo, count(*) FILTER (WHERE cur) AS tickets_actual,
       count(*) FILTER (WHERE NOT cur) AS tickets_anterior,
       count(*) FILTER (WHERE cur) - count(*) FILTER (WHERE NOT cur) AS diferencia
FROM r GROUP BY motivo
