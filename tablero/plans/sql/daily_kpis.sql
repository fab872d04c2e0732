-- Per day with any activity: payments, their amount, NPS replies and tickets.
WITH p AS (
    SELECT CAST(created_at AS DATE) AS fecha, count(*) AS n, sum(amount) AS s FROM payments GROUP BY 1
), r AS (
    SELECT CAST(response_date AS DATE) AS fecha, count(*) AS n FROM nps_responses GROUP BY 1
), t AS (
    SELECT CAST(created_at AS DATE) AS fecha, count(*) AS n FROM support_tickets GROUP BY 1
), d AS (SELECT fecha FROM p UNION SELECT fecha FROM r UNION SELECT fecha FROM t)
SELECT d.fecha, coalesce(p.n, 0) AS transacciones, CAST(p.s AS DECIMAL(38,2)) AS monto_total,
       coalesce(r.n, 0) AS nps_respuestas, coalesce(t.n, 0) AS tickets
FROM d LEFT JOIN p USING (fecha) LEFT JOIN r USING (fecha) LEFT JOIN t USING (fecha)
