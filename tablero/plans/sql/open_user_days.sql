-- Distinct users and days with an open of a tracked campaign in the month.
SELECT DISTINCT c.nombre AS campana, c.pais, c.canal, e.user_id, e.ds_dt AS event_date
FROM campaign_events e JOIN campaigns c USING (campaign_id)
WHERE e.event_type = 'open' AND e.user_id IS NOT NULL
  AND e.ds_dt BETWEEN CAST('{month}-01' AS DATE)
      AND CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
