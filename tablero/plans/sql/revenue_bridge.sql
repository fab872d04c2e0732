WITH paid AS (
    SELECT user_id, date_trunc('month', created_at) AS m, coalesce(sum(amount), 0) AS paid FROM payments GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS m FROM paid
), pairs AS (
    SELECT months.m, u.user_id, a.paid AS before, b.paid AS now,
           EXISTS (SELECT 1 FROM paid p WHERE p.user_id = u.user_id AND p.m < months.m) AS known
    FROM months CROSS JOIN (SELECT DISTINCT user_id FROM paid) u
    LEFT JOIN paid a ON a.user_id = u.user_id AND a.m = months.m - INTERVAL 1 MONTH
    LEFT JOIN paid b ON b.user_id = u.user_id AND b.m = months.m
    WHERE a.paid IS NOT NULL OR b.paid IS NOT NULL
)
SELECT strftime(m, '%Y-%m') AS mes,
       CASE WHEN now IS NULL THEN 'perdido' WHEN before IS NULL AND known THEN 'recuperado' WHEN before IS NULL THEN 'nuevo'
            WHEN now > before THEN 'sube' WHEN now < before THEN 'baja' ELSE 'igual' END AS grupo,
       count(*) AS usuarios, coalesce(sum(before), 0) AS revenue_anterior, coalesce(sum(now), 0) AS revenue_actual,
       coalesce(sum(now), 0) - coalesce(sum(before), 0) AS cambio
FROM pairs GROUP BY ALL
