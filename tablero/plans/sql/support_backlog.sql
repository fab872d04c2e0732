-- Every ticket is compared with the end of every day.
WITH t AS (
    SELECT channel, created_at,
           CASE WHEN isfinite(resolution_time_hours)
                THEN created_at + to_microseconds(CAST(round(greatest(resolution_time_hours, 0) * 3600000000) AS BIGINT)) END AS resolved_at
    FROM support_tickets
    WHERE isfinite(resolution_time_hours) OR status IN ('open', 'pending')
), d AS (
    SELECT CAST(unnest(generate_series(min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS fecha
    FROM support_tickets
)
SELECT d.fecha, c.channel,
       count(*) FILTER (CAST(t.created_at AS DATE) = d.fecha) AS nuevos,
       count(*) FILTER (CAST(t.resolved_at AS DATE) = d.fecha) AS resueltos,
       count(*) FILTER (t.created_at < d.fecha + INTERVAL 1 DAY AND (t.resolved_at IS NULL OR t.resolved_at >= d.fecha + INTERVAL 1 DAY)) AS abiertos,
       round(avg(epoch_us(CAST(d.fecha + INTERVAL 1 DAY AS TIMESTAMP)) - epoch_us(t.created_at))
             FILTER (t.created_at < d.fecha + INTERVAL 1 DAY AND (t.resolved_at IS NULL OR t.resolved_at >= d.fecha + INTERVAL 1 DAY)) / 3600000000, 6) AS antiguedad_media_hs
FROM d CROSS JOIN (SELECT DISTINCT channel FROM support_tickets) c
LEFT JOIN t ON t.channel IS NOT DISTINCT FROM c.channel
GROUP BY ALL
