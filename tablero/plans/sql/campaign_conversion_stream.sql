-- The conversion stream's final result: the campaign funnel with same-day
-- section conversions for every month; users distinct within a month.
WITH ev AS (
    SELECT strftime(e.ds_dt, '%Y-%m') AS mes, c.nombre AS campana, c.pais, c.canal,
           e.user_id, e.event_type, e.ds_dt
    FROM campaign_events e JOIN campaigns c USING (campaign_id)
), st AS (
    SELECT mes, campana, pais, canal,
           count(DISTINCT user_id) FILTER (WHERE event_type IN ('create', 'processed')) AS enviados,
           count(DISTINCT user_id) FILTER (WHERE event_type IN ('shown', 'delivered')) AS entregados,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'open') AS abiertos
    FROM ev GROUP BY ALL
), vis AS (
    SELECT DISTINCT t.usr.user_id AS user_id, t.ds,
           CASE WHEN t.path = '/fees_section/success' THEN 'costos' ELSE 'pricing' END AS section
    FROM page_tracks t
    WHERE t.usr.user_id IS NOT NULL
      AND (t.path = '/fees_section/success'
           OR (t.path = '/rate_plans/tiered/flow'
               AND CASE WHEN json_valid(t.event_data)
                        THEN json_extract_string(t.event_data, '$.step') END = '101'))
), cv AS (
    SELECT o.mes, o.campana, o.pais, o.canal,
           count(DISTINCT o.user_id) FILTER (WHERE v.section = 'costos') AS conv_costos,
           count(DISTINCT o.user_id) FILTER (WHERE v.section = 'pricing') AS conv_pricing
    FROM (SELECT DISTINCT mes, campana, pais, canal, user_id, ds_dt FROM ev
          WHERE event_type = 'open' AND user_id IS NOT NULL) o
    JOIN vis v ON v.user_id = o.user_id AND v.ds = o.ds_dt
    GROUP BY ALL
)
SELECT st.mes, st.campana, st.pais, st.canal, enviados, entregados, abiertos,
       CASE WHEN entregados > 0 THEN ((abiertos * 2000 + entregados) // (2 * entregados)) / 10::DOUBLE END AS pct_open_rate,
       coalesce(conv_costos, 0) AS conv_costos, coalesce(conv_pricing, 0) AS conv_pricing,
       CASE WHEN abiertos > 0 THEN
           ((coalesce(conv_costos, 0) + coalesce(conv_pricing, 0)) * 2000 + abiertos) // (2 * abiertos) / 10::DOUBLE
       END AS pct_conv_seccion
FROM st LEFT JOIN cv USING (mes, campana, pais, canal)
WHERE greatest(enviados, entregados, abiertos) > 0
