-- Users, sessions (30 minutes apart), mean seconds and bounce rate per app section.
WITH v AS (
    SELECT DISTINCT usr.user_id AS u, tracked_at AS t,
           coalesce(lower(regexp_extract(path, '^/*([^/?]*)', 1)), '') AS s
    FROM page_tracks WHERE usr.user_id IS NOT NULL
), p AS (SELECT *, lag(t) OVER (PARTITION BY u ORDER BY t, s) AS b FROM v),
q AS (
    SELECT *, sum(CASE WHEN b IS NULL OR t - b > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY u ORDER BY t, s ROWS UNBOUNDED PRECEDING) AS k
    FROM p
), r AS (
    SELECT *, coalesce(epoch_us(lead(t) OVER (PARTITION BY u, k ORDER BY t, s)) - epoch_us(t), 0) AS us,
           min(t) OVER (PARTITION BY u, k) AS t0, count(*) OVER (PARTITION BY u, k) AS n
    FROM q
), g AS (SELECT u, k, s, t0, n, sum(us) AS us FROM r GROUP BY ALL)
SELECT strftime(t0, '%Y-%m') AS mes, s AS seccion, count(DISTINCT u) AS usuarios_unicos,
       count(*) AS sesiones, sum(us) / 1000000 / count(*) AS tiempo_promedio,
       100.0 * count_if(n = 1) / count(*) AS bounce_rate
FROM g GROUP BY 1, 2
