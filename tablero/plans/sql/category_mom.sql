-- Per category, count and revenue of the month next to the month before.
WITH b AS (
    SELECT CAST('{month}-01' AS DATE) AS m0,
           CAST(CAST('{month}-01' AS DATE) - INTERVAL 1 MONTH AS DATE) AS p0,
           CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS m1
), r AS (
    SELECT t.*, CAST(t.created_at AS DATE) >= b.m0 AS cur
    FROM payments t, b
    WHERE CAST(t.created_at AS DATE) BETWEEN b.p0 AND b.m1
)
SELECT category,
       count(*) FILTER (WHERE cur) AS transacciones_actual,
       CAST(sum(amount) FILTER (WHERE cur) AS DECIMAL(38,2)) AS revenue_actual,
       count(*) FILTER (WHERE NOT cur) AS transacciones_anterior,
       CAST(sum(amount) FILTER (WHERE NOT cur) AS DECIMAL(38,2)) AS revenue_anterior
FROM r GROUP BY category
