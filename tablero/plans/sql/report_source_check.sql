-- Rows, days without rows and latest day of every source of the month's report.
WITH d AS (
    SELECT 'campaign_events' AS fuente, NULL AS survey, ds_dt AS dia FROM campaign_events
    UNION ALL SELECT 'page_tracks', NULL, ds FROM page_tracks
    UNION ALL SELECT 'payments', NULL, CAST(created_at AS DATE) FROM payments
    UNION ALL SELECT 'nps_responses', NULL, CAST(response_date AS DATE) FROM nps_responses
    UNION ALL SELECT 'support_tickets', NULL, CAST(created_at AS DATE) FROM support_tickets
    UNION ALL SELECT 'survey_responses', survey, CAST(try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    FROM survey_responses
    WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), s(fuente, survey) AS (
    VALUES ('campaign_events', NULL), ('page_tracks', NULL), ('payments', NULL), ('nps_responses', NULL),
           ('support_tickets', NULL), ('survey_responses', 'fee_simulator_lite'),
           ('survey_responses', 'fee_simulator'), ('survey_responses', 'fees'), ('survey_responses', 'rate_plans')
)
SELECT s.fuente, s.survey, count_if(strftime(dia, '%Y-%m') = '{month}') AS filas,
       count_if(strftime(dia, '%Y-%m') = strftime(CAST('{month}-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
           AS filas_mes_anterior,
       CAST(day(last_day(CAST('{month}-01' AS DATE)))
            - count(DISTINCT CASE WHEN strftime(dia, '%Y-%m') = '{month}' THEN dia END) AS INTEGER) AS dias_sin_datos,
       max(dia) AS ultimo_dia
FROM s LEFT JOIN d ON s.fuente = d.fuente AND s.survey IS NOT DISTINCT FROM d.survey
GROUP BY 1, 2
