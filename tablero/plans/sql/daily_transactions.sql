-- Count and amount per day of the report month.
SELECT CAST(created_at AS DATE) AS fecha, count(*) AS transacciones,
       CAST(sum(amount) AS DECIMAL(38,2)) AS monto_total
FROM payments
WHERE CAST(created_at AS DATE) BETWEEN CAST('{month}-01' AS DATE)
      AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
GROUP BY 1
