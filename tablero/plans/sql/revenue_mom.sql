-- Payments of the report month and of the month before: count, exact
-- revenue and mean ticket; both rows exist even when a month is empty.
WITH bounds AS (
    SELECT CAST('{month}-01' AS DATE) AS m0
), periods AS (
    SELECT 'Mes actual' AS periodo, m0 AS fecha_inicio,
           CAST(m0 + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS fecha_fin
    FROM bounds
    UNION ALL
    SELECT 'Mes anterior', CAST(m0 - INTERVAL 1 MONTH AS DATE), CAST(m0 - INTERVAL 1 DAY AS DATE)
    FROM bounds
)
SELECT p.periodo, p.fecha_inicio, p.fecha_fin,
       count(t.created_at) AS transacciones,
       CAST(sum(t.amount) AS DECIMAL(38,2)) AS revenue_total,
       CAST(sum(t.amount) AS DOUBLE) / nullif(count(t.amount), 0) AS ticket_promedio
FROM periods p
LEFT JOIN payments t
       ON CAST(t.created_at AS DATE) BETWEEN p.fecha_inicio AND p.fecha_fin
GROUP BY p.periodo, p.fecha_inicio, p.fecha_fin
