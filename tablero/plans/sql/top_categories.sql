-- Ten categories with most revenue in the month; share of the month's rows
-- rounded half away from zero on the exact ratio, taken before the cut.
WITH m AS (
    SELECT * FROM payments
    WHERE CAST(created_at AS DATE) BETWEEN CAST('{month}-01' AS DATE)
          AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
), g AS (
    SELECT category, count(*) AS transacciones,
           CAST(sum(amount) AS DECIMAL(38,2)) AS revenue_total
    FROM m GROUP BY category
), t AS (SELECT sum(transacciones) AS total FROM g)
SELECT category, transacciones, revenue_total,
       ((transacciones * 20000 + total) // (2 * total)) / 100::DOUBLE AS pct_transacciones
FROM g, t
ORDER BY revenue_total DESC NULLS LAST, category ASC NULLS LAST
LIMIT 10
