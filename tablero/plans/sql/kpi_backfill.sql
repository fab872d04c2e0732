-- Headline figures for every month from the earliest to the latest with data
-- in payments, nps_responses or support_tickets, empty months included.
WITH b AS (
    SELECT min(d) AS d0, max(d) AS d1 FROM (
        SELECT CAST(created_at AS DATE) AS d FROM payments
        UNION ALL SELECT CAST(response_date AS DATE) FROM nps_responses
        UNION ALL SELECT CAST(created_at AS DATE) FROM support_tickets)
), m AS (
    SELECT strftime(x, '%Y-%m') AS mes
    FROM b, generate_series(date_trunc('month', d0), date_trunc('month', d1), INTERVAL 1 MONTH) g(x)
), p AS (
    SELECT strftime(created_at, '%Y-%m') AS mes, count(*) AS n, sum(amount) AS s, count(amount) AS nn
    FROM payments GROUP BY 1
), r AS (
    SELECT strftime(response_date, '%Y-%m') AS mes, count(*) AS n,
           count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score IS NULL OR score < 7) AS pd
    FROM nps_responses GROUP BY 1
), t AS (
    SELECT strftime(created_at, '%Y-%m') AS mes, count(*) AS n, sum(CAST(CAST(resolution_time_hours AS DECIMAL(24,6)) * 1000000 AS HUGEINT)) AS h,
           1000000 * count(resolution_time_hours) AS hn
    FROM support_tickets GROUP BY 1
)
SELECT m.mes, coalesce(p.n, 0) AS transacciones, CAST(p.s AS DECIMAL(38,2)) AS revenue_total,
       CAST(p.s AS DOUBLE) / nullif(p.nn, 0) AS ticket_promedio,
       coalesce(r.n, 0) AS nps_respuestas,
       CASE WHEN r.n > 0 THEN sign(r.pd) * ((abs(r.pd) * 2000 + r.n) // (2 * r.n)) / 10::DOUBLE END AS nps,
       coalesce(t.n, 0) AS tickets,
       CAST((20 * t.h + t.hn) // (2 * nullif(t.hn, 0)) AS DOUBLE) / 10 AS tiempo_resolucion_promedio_hs
FROM m LEFT JOIN p USING (mes) LEFT JOIN r USING (mes) LEFT JOIN t USING (mes)
