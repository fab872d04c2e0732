WITH u AS (
    SELECT strftime(ds_dt, '%Y-%m') AS mes, user_id,
           count(DISTINCT event_id) FILTER (event_type IN ('shown', 'delivered')) AS mensajes,
           count(DISTINCT event_id) FILTER (event_type = 'open') AS opens,
           bool_or(event_type = 'unsubscribe') AS gone
    FROM campaign_events WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT mes, mensajes, count(*) AS usuarios, CAST(sum(opens) AS BIGINT) AS aperturas,
       100 * sum(opens) / (count(*) * mensajes) AS pct_apertura,
       count(*) FILTER (gone) AS bajas, 100 * (count(*) FILTER (gone)) / count(*) AS pct_bajas
FROM u WHERE mensajes > 0 GROUP BY mes, mensajes
