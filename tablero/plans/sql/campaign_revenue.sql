-- The month's payments by the tracked campaign last opened in the 7 days before.
WITH o AS (
    SELECT user_id, event_ts, min(campaign_id) AS campaign_id FROM campaign_events
    WHERE event_type = 'open' AND event_ts IS NOT NULL
      AND campaign_id IN (SELECT campaign_id FROM campaigns)
    GROUP BY ALL
), p AS (
    SELECT * FROM payments WHERE strftime(created_at, '%Y-%m') = '{month}'
)
SELECT c.nombre AS campana, c.pais, c.canal, count(*) AS transacciones,
       count(DISTINCT p.user_id) AS usuarios, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue_total
FROM p ASOF LEFT JOIN o ON p.user_id = o.user_id AND p.created_at >= o.event_ts
LEFT JOIN campaigns c ON c.campaign_id = o.campaign_id AND o.event_ts >= p.created_at - INTERVAL 7 DAY
GROUP BY 1, 2, 3
