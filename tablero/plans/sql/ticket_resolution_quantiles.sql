-- Exact interpolated median and 90th percentile of resolution hours per
-- month and reason, with the count and maximum of the non-NULL hours.
SELECT strftime(created_at, '%Y-%m') AS mes, motivo,
       count(resolution_time_hours) AS n,
       quantile_cont(resolution_time_hours, 0.5) AS p50_hs,
       quantile_cont(resolution_time_hours, 0.9) AS p90_hs,
       max(resolution_time_hours) AS max_hs
FROM support_tickets GROUP BY ALL
