-- The month's funnel and same-day conversions per tracked campaign id.
WITH b AS (
    SELECT CAST('{month}-01' AS DATE) AS d0,
           CAST(CAST('{month}-01' AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d1
), ev AS (
    SELECT e.campaign_id, e.user_id, e.event_type, e.ds_dt
    FROM campaign_events e JOIN campaigns c USING (campaign_id), b
    WHERE e.ds_dt BETWEEN b.d0 AND b.d1
), st AS (
    SELECT campaign_id,
           count(DISTINCT user_id) FILTER (WHERE event_type IN ('create', 'processed')) AS enviados,
           count(DISTINCT user_id) FILTER (WHERE event_type IN ('shown', 'delivered')) AS entregados,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'open') AS abiertos
    FROM ev GROUP BY ALL
), vis AS (
    SELECT DISTINCT t.usr.user_id AS user_id, t.ds,
           CASE WHEN t.path = '/fees_section/success' THEN 'costos' ELSE 'pricing' END AS section
    FROM page_tracks t, b
    WHERE t.ds BETWEEN b.d0 AND b.d1 AND t.usr.user_id IS NOT NULL
      AND (t.path = '/fees_section/success'
           OR (t.path = '/rate_plans/tiered/flow'
               AND CASE WHEN json_valid(t.event_data)
                        THEN json_extract_string(t.event_data, '$.step') END = '101'))
), cv AS (
    SELECT o.campaign_id,
           count(DISTINCT o.user_id) FILTER (WHERE v.section = 'costos') AS conv_costos,
           count(DISTINCT o.user_id) FILTER (WHERE v.section = 'pricing') AS conv_pricing
    FROM (SELECT DISTINCT campaign_id, user_id, ds_dt FROM ev
          WHERE event_type = 'open' AND user_id IS NOT NULL) o
    JOIN vis v ON v.user_id = o.user_id AND v.ds = o.ds_dt
    GROUP BY ALL
)
SELECT c.campaign_id, c.nombre, c.pais, c.canal, enviados, entregados, abiertos,
       CASE WHEN entregados > 0 THEN ((abiertos * 2000 + entregados) // (2 * entregados)) / 10::DOUBLE END AS pct_open_rate,
       coalesce(conv_costos, 0) AS conv_costos, coalesce(conv_pricing, 0) AS conv_pricing
FROM campaigns c JOIN st USING (campaign_id) LEFT JOIN cv USING (campaign_id)
WHERE greatest(enviados, entregados, abiertos) > 0
