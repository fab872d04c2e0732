-- Campaign ids with events in the month that are not tracked campaigns.
SELECT e.campaign_id, count(*) AS eventos, count(DISTINCT e.user_id) AS usuarios,
       count(DISTINCT e.user_id) FILTER (WHERE e.event_type = 'open') AS abiertos,
       min(e.ds_dt) AS primer_dia, max(e.ds_dt) AS ultimo_dia
FROM campaign_events e
WHERE e.ds_dt BETWEEN CAST('{month}-01' AS DATE)
      AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
  AND e.campaign_id NOT IN (SELECT campaign_id FROM campaigns)
GROUP BY e.campaign_id
