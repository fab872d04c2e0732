-- Users by the month they were first seen in and the months they are active in.
WITH a AS (
    SELECT DISTINCT usr.user_id AS u, CAST(date_trunc('month', ds) AS TIMESTAMP) AS m
    FROM page_tracks WHERE usr.user_id IS NOT NULL AND ds IS NOT NULL
), f AS (SELECT u, m, min(m) OVER (PARTITION BY u) AS c FROM a),
k AS (SELECT c, count(DISTINCT u) AS n FROM f GROUP BY 1),
g AS (SELECT c, n, unnest(generate_series(c, (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS m FROM k)
SELECT strftime(g.c, '%Y-%m') AS cohorte, strftime(g.m, '%Y-%m') AS mes, n AS usuarios_cohorte,
       count(f.u) AS activos, 100.0 * count(f.u) / n AS pct_retencion
FROM g LEFT JOIN f ON f.c = g.c AND f.m = g.m GROUP BY g.c, g.m, n
