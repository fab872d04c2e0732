-- Count, revenue and share of the month's payments per month and category.
WITH g AS (
    SELECT strftime(created_at, '%Y-%m') AS mes, category, count(*) AS transacciones,
           CAST(sum(amount) AS DECIMAL(38,2)) AS revenue_total
    FROM payments GROUP BY ALL
), s AS (SELECT *, sum(transacciones) OVER (PARTITION BY mes) AS total FROM g)
SELECT mes, category, transacciones, revenue_total,
       ((transacciones * 20000 + total) // (2 * total)) / 100::DOUBLE AS pct_transacciones
FROM s
