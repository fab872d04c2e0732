-- Per month, the ten categories with most revenue and their share of the month.
WITH g AS (
    SELECT strftime(created_at, '%Y-%m') AS mes, category, count(*) AS transacciones,
           CAST(sum(amount) AS DECIMAL(38,2)) AS revenue_total
    FROM payments GROUP BY ALL
), s AS (
    SELECT *, sum(transacciones) OVER (PARTITION BY mes) AS total,
           row_number() OVER (PARTITION BY mes ORDER BY revenue_total DESC NULLS LAST,
                                                     category ASC NULLS LAST) AS rank
    FROM g
)
SELECT mes, CAST(rank AS INTEGER) AS rank, category, transacciones, revenue_total,
       ((transacciones * 20000 + total) // (2 * total)) / 100::DOUBLE AS pct_transacciones
FROM s WHERE rank <= 10
