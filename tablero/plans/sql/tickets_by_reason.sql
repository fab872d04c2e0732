-- Tickets of the month per reason as stored: share (2 dp) and mean hours
-- (1 dp), both rounded half away from zero.
WITH g AS (
    SELECT motivo, count(*) AS tickets, sum(CAST(CAST(resolution_time_hours AS DECIMAL(24,6)) * 1000000 AS HUGEINT)) AS h,
           1000000 * count(resolution_time_hours) AS hn
    FROM support_tickets
    WHERE CAST(created_at AS DATE) BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
    GROUP BY motivo
), t AS (SELECT sum(tickets) AS total FROM g)
SELECT motivo, tickets,
       ((tickets * 20000 + total) // (2 * total)) / 100::DOUBLE AS pct_total,
       CAST((20 * h + hn) // (2 * nullif(hn, 0)) AS DOUBLE) / 10 AS tiempo_resolucion_promedio_hs
FROM g, t
