-- Tickets per month, channel and status with share of the month and mean hours.
WITH g AS (
    SELECT strftime(created_at, '%Y-%m') AS mes, channel, status, count(*) AS tickets,
           sum(CAST(CAST(resolution_time_hours AS DECIMAL(24,6)) * 1000000 AS HUGEINT)) AS h,
           1000000 * count(resolution_time_hours) AS hn
    FROM support_tickets GROUP BY ALL
), s AS (SELECT *, sum(tickets) OVER (PARTITION BY mes) AS total FROM g)
SELECT mes, channel, status, tickets,
       ((tickets * 20000 + total) // (2 * total)) / 100::DOUBLE AS pct_total,
       CAST((20 * h + hn) // (2 * nullif(hn, 0)) AS DOUBLE) / 10 AS tiempo_resolucion_promedio_hs
FROM s
