WITH ids AS (
    SELECT user_id FROM payments UNION SELECT user_id FROM nps_responses UNION SELECT user_id FROM support_tickets
    UNION SELECT user_id FROM campaign_events UNION SELECT usr.user_id FROM page_tracks
), p AS (
    SELECT user_id, count(*) AS pagos, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue_total, max(created_at) AS ultimo_pago
    FROM payments GROUP BY ALL
), n AS (
    SELECT user_id, score FROM nps_responses
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY response_date DESC, response_id DESC) = 1
), t AS (
    SELECT user_id, count(*) AS tickets, count(*) FILTER (status IN ('open', 'pending')) AS abiertos FROM support_tickets GROUP BY ALL
), e AS (
    SELECT user_id, count(DISTINCT event_id) FILTER (event_type IN ('shown', 'delivered')) AS mensajes,
           count(DISTINCT event_id) FILTER (event_type = 'open') AS aperturas, bool_or(event_type = 'unsubscribe') AS baja
    FROM campaign_events GROUP BY ALL
), v AS (
    SELECT usr.user_id AS user_id, count(DISTINCT ds) AS dias FROM page_tracks GROUP BY ALL
)
SELECT ids.user_id, coalesce(pagos, 0) AS pagos, revenue_total, ultimo_pago, n.score AS ultimo_score,
       coalesce(tickets, 0) AS tickets, coalesce(abiertos, 0) AS tickets_abiertos, coalesce(mensajes, 0) AS mensajes,
       coalesce(aperturas, 0) AS aperturas, coalesce(baja, false) AS baja, coalesce(dias, 0) AS dias_activos
FROM ids LEFT JOIN p USING (user_id) LEFT JOIN n USING (user_id) LEFT JOIN t USING (user_id)
LEFT JOIN e USING (user_id) LEFT JOIN v USING (user_id)
WHERE ids.user_id IS NOT NULL
