-- Event counts by stage in the month for every tracked campaign, zero when none.
WITH b AS (
    SELECT CAST('{month}-01' AS DATE) AS d0,
           CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d1
), e AS (
    SELECT e.* FROM campaign_events e, b WHERE e.ds_dt BETWEEN b.d0 AND b.d1
)
SELECT c.campaign_id, c.nombre, c.pais, c.canal,
       count(e.campaign_id) AS eventos,
       count(e.campaign_id) FILTER (WHERE e.event_type IN ('create', 'processed')) AS enviados_ev,
       count(e.campaign_id) FILTER (WHERE e.event_type IN ('shown', 'delivered')) AS entregados_ev,
       count(e.campaign_id) FILTER (WHERE e.event_type = 'open') AS abiertos_ev,
       count(e.campaign_id) FILTER (WHERE e.event_type NOT IN ('create', 'processed', 'shown', 'delivered', 'open')) AS otros_ev
FROM campaigns c LEFT JOIN e USING (campaign_id)
GROUP BY ALL
