-- Stage users and open rate per month, country and channel from the month's
-- last day minus five months (clamped) to that last day.
WITH b AS (
    SELECT CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d1
), w AS (SELECT CAST(d1 - INTERVAL 5 MONTH AS DATE) AS d0, d1 FROM b),
ev AS (
    SELECT strftime(e.ds_dt, '%Y-%m') AS mes, c.pais, c.canal, e.user_id, e.event_type
    FROM campaign_events e JOIN campaigns c USING (campaign_id), w
    WHERE e.ds_dt BETWEEN w.d0 AND w.d1
), st AS (
    SELECT mes, pais, canal,
           count(DISTINCT user_id) FILTER (WHERE event_type IN ('create', 'processed')) AS enviados,
           count(DISTINCT user_id) FILTER (WHERE event_type IN ('shown', 'delivered')) AS entregados,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'open') AS abiertos
    FROM ev GROUP BY ALL
)
SELECT mes, pais, canal, enviados, entregados, abiertos,
       CASE WHEN entregados > 0 THEN ((abiertos * 2000 + entregados) // (2 * entregados)) / 10::DOUBLE END AS pct_open_rate
FROM st WHERE greatest(enviados, entregados, abiertos) > 0
