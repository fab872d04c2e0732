-- Openers of tracked campaigns with a visit to a target section on the same day.
WITH b AS (
    SELECT CAST('{month}-01' AS DATE) AS d0,
           CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d1
), o AS (
    SELECT DISTINCT c.nombre AS campana, c.pais, c.canal, e.user_id, e.ds_dt AS day
    FROM campaign_events e JOIN campaigns c USING (campaign_id), b
    WHERE e.event_type = 'open' AND e.user_id IS NOT NULL AND e.ds_dt BETWEEN b.d0 AND b.d1
), v AS (
    SELECT DISTINCT t.usr.user_id AS user_id, t.ds,
           CASE WHEN t.path = '/fees_section/success' THEN 'costos' ELSE 'pricing' END AS section
    FROM page_tracks t, b
    WHERE t.ds BETWEEN b.d0 AND b.d1 AND t.usr.user_id IS NOT NULL
      AND (t.path = '/fees_section/success'
           OR (t.path = '/rate_plans/tiered/flow'
               AND CASE WHEN json_valid(t.event_data)
                        THEN json_extract_string(t.event_data, '$.step') END = '101'))
)
SELECT DISTINCT o.campana, o.pais, o.canal, o.user_id, o.day, v.section
FROM o JOIN v ON v.user_id = o.user_id AND v.ds = o.day
