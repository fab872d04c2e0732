-- NPS by the reasons of tickets in the 30 days before a reply, and without any.
WITH r AS (SELECT row_number() OVER () AS id, * FROM nps_responses),
m AS (
    SELECT DISTINCT r.id, r.score, t.user_id IS NOT NULL AS con_ticket, t.motivo
    FROM r LEFT JOIN support_tickets t ON t.user_id = r.user_id AND t.created_at <= r.response_date
         AND t.created_at >= r.response_date - INTERVAL 30 DAY
), g AS (
    SELECT con_ticket, motivo, count(*) AS n, count_if(score >= 9) AS p,
           count_if(score < 7 OR score IS NULL) AS d
    FROM m GROUP BY 1, 2
)
SELECT con_ticket, motivo, n AS respuestas, ((d * 2000 + n) // (2 * n)) / 10.0 AS pct_detractores,
       sign(p - d) * ((abs(p - d) * 2000 + n) // (2 * n)) / 10.0 AS nps
FROM g
