-- The daily payments stream's final result: count and amount for every day.
SELECT CAST(created_at AS DATE) AS fecha, count(*) AS transacciones,
       CAST(sum(amount) AS DECIMAL(38,2)) AS monto_total
FROM payments
GROUP BY 1
