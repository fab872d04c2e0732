-- Monthly revenue with the change against the calendar month before,
-- rounded half away from zero on the exact ratio.
WITH g AS (
    SELECT strftime(created_at, '%Y-%m') AS mes,
           CAST(date_trunc('month', created_at) AS DATE) AS m0,
           count(*) AS transacciones,
           CAST(sum(amount) AS DECIMAL(38,2)) AS revenue_total,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS ticket_promedio
    FROM payments GROUP BY ALL
), j AS (
    SELECT g.*, p.revenue_total AS revenue_prev,
           CAST(g.revenue_total * 100 AS HUGEINT) - CAST(p.revenue_total * 100 AS HUGEINT) AS dn,
           CAST(p.revenue_total * 100 AS HUGEINT) AS dd
    FROM g LEFT JOIN g p ON p.m0 = CAST(g.m0 - INTERVAL 1 MONTH AS DATE)
)
SELECT mes, transacciones, revenue_total, ticket_promedio, revenue_prev,
       CASE WHEN dd <> 0 THEN
           sign(dn) * sign(dd) * ((abs(dn) * 2000 + abs(dd)) // (2 * abs(dd))) / 10::DOUBLE
       END AS cambio_pct
FROM j
